-- uses: candidate_proposals, latest_replies
SELECT source_path, receipt_id, book_id, CASE WHEN context_error IS NULL THEN reply_id END AS reply_id,
       categorization_account, account_action, amount_cents, proposal_status
FROM candidate_proposals LEFT JOIN latest_replies USING (receipt_id, book_id)
WHERE validation_status = 'ready_for_review'
