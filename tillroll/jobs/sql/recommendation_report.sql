-- uses: file_contexts, unpack_recommendations
SELECT source_path, merchant, c.book_id, account_policy, available_account_count, decision, existing_account,
       suggested_new_account, rationale, decision_confidence, context_error
FROM file_contexts c
LEFT JOIN unpack_recommendations r
  ON r.receipt_id = c.receipt_id AND r.book_id = if(context_error IS NULL, c.book_id, NULL)
WHERE validation_status = 'ready_for_review'
