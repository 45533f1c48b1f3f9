WITH winners AS (
    SELECT * EXCLUDE (change_id) FROM book_account_changes
    WHERE book_id IS NOT NULL AND account_name IS NOT NULL AND account_type IS NOT NULL AND active IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY book_id, account_name ORDER BY updated_at DESC, change_id DESC) = 1
)
SELECT w.*, if(s.book_id IS NULL, 'inserted', 'updated') AS action
FROM winners w LEFT JOIN book_accounts s USING (book_id, account_name)
UNION ALL
SELECT *, 'kept' FROM book_accounts ANTI JOIN winners USING (book_id, account_name)
