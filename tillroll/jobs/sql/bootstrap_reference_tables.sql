WITH books AS (
    SELECT book_id FROM book_settings
    UNION SELECT book_id FROM book_accounts
    UNION SELECT book_id FROM receipt_assignments
)
SELECT book_id, account_policy, default_payment_account,
       (SELECT count(*) FROM book_accounts a WHERE a.book_id = books.book_id) AS account_count,
       (SELECT count(*) FROM book_accounts a WHERE a.book_id = books.book_id AND active) AS active_account_count,
       (SELECT count(*) FROM receipt_assignments a WHERE a.book_id = books.book_id) AS assignment_count
FROM books LEFT JOIN book_settings USING (book_id)
