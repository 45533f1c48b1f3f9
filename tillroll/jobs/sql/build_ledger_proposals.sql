-- uses: candidate_proposals
SELECT source_path, receipt_id, book_id, decision, categorization_account, account_action, recommendation_confidence,
       amount_cents, proposed_postings, proposal_balanced, proposal_status
FROM candidate_proposals
WHERE validation_status = 'ready_for_review'
