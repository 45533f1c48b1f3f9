-- uses: bootstrap_reference_tables
WITH chart AS (
    SELECT * FROM book_accounts WHERE active
), problems AS (
    SELECT book_id, 'no_settings' AS problem FROM bootstrap_reference_tables WHERE account_policy IS NULL
    UNION SELECT book_id, 'unknown_policy' FROM book_settings WHERE account_policy NOT IN ('strict', 'guard', 'off')
    UNION SELECT s.book_id, 'bad_payment_account' FROM book_settings s
          ANTI JOIN chart ON chart.book_id = s.book_id AND account_name = default_payment_account
    UNION SELECT book_id, 'no_active_accounts' FROM bootstrap_reference_tables WHERE active_account_count = 0
    UNION SELECT book_id, 'no_expense_accounts' FROM chart
          GROUP BY book_id HAVING NOT bool_or(account_name LIKE 'Expenses:%')
    UNION SELECT book_id, 'malformed_name' FROM chart WHERE list_contains(string_split(account_name, ':'), '')
    UNION SELECT book_id, 'type_mismatch' FROM chart WHERE account_type <> string_split(account_name, ':')[1]
    UNION SELECT book_id, 'lookalike_names' FROM chart
          GROUP BY book_id, lower(trim(account_name, ' ')) HAVING count(*) > 1
)
SELECT book_id, problem, assignment_count AS assigned_receipts
FROM problems JOIN bootstrap_reference_tables USING (book_id)
