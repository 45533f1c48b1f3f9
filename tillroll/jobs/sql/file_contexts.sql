-- Every checked receipt, ready or not, with its book and what that book lacks.
-- uses: checked_receipts, account_catalogs
SELECT r.*, book_id, account_policy, default_payment_account, available_accounts,
       account_count AS available_account_count,
       CASE WHEN assigned_at IS NULL THEN 'missing_receipt_assignment'
            WHEN account_policy || default_payment_account IS NULL THEN 'missing_book_settings'
            WHEN account_count IS NULL THEN 'missing_book_accounts' END AS context_error
FROM checked_receipts r
LEFT JOIN receipt_assignments USING (receipt_id)
LEFT JOIN book_settings USING (book_id)
LEFT JOIN account_catalogs USING (book_id)
