-- uses: file_contexts
SELECT source_path, receipt_id, book_id, account_policy, default_payment_account, available_account_count, context_error
FROM file_contexts
WHERE validation_status = 'ready_for_review'
