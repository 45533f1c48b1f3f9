-- The proposal that each file would get if it were ready. `hold` is the reason to hold it back whatever its scores are.
-- uses: file_contexts, resolve_accounts
WITH joined AS (
    SELECT c.*, recommendation_error, decision, suggested_new_account, categorization_account, account_action,
           coalesce(r.recommendation_confidence, 0) AS recommendation_confidence,
           (total::DECIMAL(24, 2) * 100)::BIGINT AS amount_cents,
           a.account_name AS payment_account,
           categorization_account || a.account_name IS NOT NULL AS proposal_balanced
    FROM file_contexts c
    LEFT JOIN resolve_accounts r
      ON r.receipt_id = c.receipt_id AND r.book_id = if(context_error IS NULL, c.book_id, NULL)
    LEFT JOIN book_accounts a ON a.book_id = c.book_id AND a.account_name = default_payment_account AND a.active
)
SELECT *,
       CASE WHEN proposal_balanced
            THEN [{'account': categorization_account, 'amount': amount_cents},
                  {'account': payment_account, 'amount': -amount_cents}] END AS proposed_postings,
       coalesce(context_error,
           CASE WHEN recommendation_error IS NOT NULL THEN 'recommendation_error'
                WHEN coalesce(decision, 'uncertain') = 'uncertain' THEN 'needs_manual_categorization'
                WHEN payment_account IS NULL THEN 'invalid_payment_account'
                WHEN account_action IS NOT NULL THEN NULL
                WHEN decision = 'existing_account' THEN 'invalid_existing_account'
                WHEN decision = 'new_account' AND suggested_new_account IS NOT NULL THEN 'invalid_new_account'
           END) AS hold,
       coalesce(hold, if(recommendation_confidence < 0.8, 'low_confidence', NULL),
                if(proposal_balanced, 'ready_for_review', 'unbalanced_proposal')) AS proposal_status
FROM joined
