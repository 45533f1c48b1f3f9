WITH winners AS (
    SELECT * EXCLUDE (change_id) FROM book_setting_changes
    WHERE book_id IS NOT NULL AND account_policy IS NOT NULL AND default_payment_account IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY updated_at DESC, change_id DESC) = 1
)
SELECT w.*, if(s.book_id IS NULL, 'inserted', 'updated') AS action
FROM winners w LEFT JOIN book_settings s USING (book_id)
UNION ALL
SELECT *, 'kept' FROM book_settings ANTI JOIN winners USING (book_id)
