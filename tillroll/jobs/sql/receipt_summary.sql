-- uses: checked_receipts, build_ledger_proposals
SELECT source_path, source_file, merchant, total, validation_status, book_id, decision, account_action,
       categorization_account, recommendation_confidence, proposal_status, proposal_balanced, proposed_postings
FROM checked_receipts LEFT JOIN build_ledger_proposals USING (source_path)
