-- uses: review_queue, latest_records
WITH latest AS (
    SELECT receipt_id, decision_id, verdict,
           CASE verdict WHEN 'approved' THEN categorization_account WHEN 'corrected' THEN corrected_account END
               AS final_account
    FROM review_decisions JOIN review_queue USING (receipt_id, book_id)
    WHERE verdict IN ('approved', 'rejected')
       OR verdict = 'corrected' AND regexp_full_match(corrected_account, 'Expenses(:[^:]+)+')
    QUALIFY row_number() OVER (PARTITION BY receipt_id ORDER BY decided_at DESC, decision_id DESC) = 1
), reviewed AS (
    SELECT *, trim(regexp_replace(lower(merchant), '[\pZ\t-\r\x{85}]+', ' ', 'g')) AS merchant_key
    FROM review_queue LEFT JOIN latest USING (receipt_id)
), history AS (
    SELECT book_id, trim(regexp_replace(lower(merchant), '[\pZ\t-\r\x{85}]+', ' ', 'g')) AS merchant_key,
           expense_account AS rule_account
    FROM latest_records ANTI JOIN (FROM latest WHERE final_account IS NOT NULL) USING (receipt_id)
    UNION ALL
    SELECT book_id, merchant_key, final_account FROM reviewed
), merchant_rules AS (
    SELECT book_id, merchant_key, rule_account, count(*) AS rule_support
    FROM history WHERE rule_account IS NOT NULL AND merchant_key <> ''
    GROUP BY book_id, merchant_key, rule_account
    WINDOW shop AS (PARTITION BY book_id, merchant_key)
    QUALIFY sum(count(*)) OVER shop >= 2 AND row_number() OVER (shop ORDER BY count(*) DESC, rule_account) = 1
)
SELECT receipt_id, book_id, merchant, amount_cents, decision_id, coalesce(verdict, 'pending') AS review_status,
       final_account,
       CASE WHEN verdict IS NULL THEN row_number() OVER (PARTITION BY book_id, verdict ORDER BY queue_position) END
           AS queue_position,
       rule_account, rule_support
FROM reviewed LEFT JOIN merchant_rules USING (book_id, merchant_key)
