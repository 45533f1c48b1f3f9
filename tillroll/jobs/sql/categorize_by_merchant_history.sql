-- uses: file_contexts
WITH precedents AS (
    SELECT r.*, trim(regexp_replace(lower(merchant), '[\pZ\t-\r\x{85}]+', ' ', 'g')) AS merchant_key
    FROM receipt_records r
    SEMI JOIN book_accounts a ON a.book_id = r.book_id AND a.account_name = r.expense_account AND a.active
)
SELECT source_path, f.receipt_id, f.book_id, f.merchant_key, expense_account AS suggested_account,
       record_id AS precedent_id
FROM file_contexts f
LEFT JOIN precedents p
  ON p.book_id = f.book_id AND p.merchant_key = f.merchant_key AND p.merchant_key <> ''
 AND keyed_at < ingested_at AND p.receipt_id IS DISTINCT FROM f.receipt_id
WHERE validation_status = 'ready_for_review' AND context_error IS NULL
QUALIFY row_number() OVER (PARTITION BY source_path ORDER BY keyed_at DESC, record_id DESC) = 1
