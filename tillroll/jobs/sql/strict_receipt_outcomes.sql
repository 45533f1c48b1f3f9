-- uses: candidate_proposals
WITH judged AS (
    SELECT *,
           if(fault IS NULL AND lacks_amount, 'arithmetic_mismatch', validation_status) AS strict_validation,
           CASE WHEN strict_validation <> 'ready_for_review' THEN NULL
                WHEN coalesce(context_error, recommendation_error) IS NOT NULL THEN proposal_status
                WHEN decision NOT IN ('existing_account', 'new_account') THEN 'needs_manual_categorization'
                WHEN hold IS NOT NULL THEN hold
                WHEN categorization_account IS NULL THEN 'invalid_new_account'
                WHEN categorization_account NOT LIKE 'Expenses:%' THEN 'invalid_existing_account'
                ELSE proposal_status END AS strict_proposal
    FROM candidate_proposals
    QUALIFY row_number() OVER (PARTITION BY receipt_id ORDER BY source_path) = 1
)
SELECT receipt_id, source_path, strict_validation AS validation_status,
       CASE WHEN strict_proposal IS NOT NULL THEN book_id END AS book_id, strict_proposal AS proposal_status,
       strict_validation <> j.validation_status OR coalesce(strict_proposal <> j.proposal_status, false) AS changed
FROM judged j
