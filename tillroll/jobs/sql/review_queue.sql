-- uses: candidate_proposals
WITH kept AS (
    SELECT * FROM candidate_proposals
    WHERE validation_status = 'ready_for_review' AND proposal_status = 'ready_for_review'
    QUALIFY row_number() OVER (PARTITION BY receipt_id ORDER BY source_path) = 1
)
SELECT receipt_id, book_id, row_number() OVER (PARTITION BY book_id ORDER BY ingested_at, receipt_id) AS queue_position,
       source_path, ingested_at, merchant, receipt_date, currency, amount_cents, categorization_account,
       account_action, payment_account
FROM kept
