WITH states AS (
    SELECT * FROM book_account_changes
    WHERE book_id IS NOT NULL AND account_name IS NOT NULL AND account_type IS NOT NULL AND active IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM book_accounts
), moments AS (
    SELECT *, struct_pack(account_type, description, active) AS state FROM states
    QUALIFY row_number() OVER (PARTITION BY book_id, account_name, updated_at ORDER BY change_id DESC NULLS LAST) = 1
), versions AS (
    SELECT * FROM moments
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY book_id, account_name ORDER BY updated_at)
)
SELECT book_id, account_name, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY book_id, account_name ORDER BY updated_at) AS valid_to,
       account_type, description, active
FROM versions
