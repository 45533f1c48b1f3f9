-- Typed receipts with both checks. `fault` is the reason to block a receipt whatever its scores are.
-- uses: typed_headers, normalize_line_items
WITH sums AS (
    SELECT source_path, sum(line_total) AS item_sum, bool_or(line_total IS NULL) AS lacks_amount
    FROM normalize_line_items
    GROUP BY source_path
), checks AS (
    SELECT *,
           CASE WHEN json_type(body, '$.response.line_items') = 'ARRAY'
                THEN json_array_length(body, '$.response.line_items') END AS item_count,
           CASE WHEN item_count = 0 THEN 0::DECIMAL(18, 2)
                WHEN NOT lacks_amount THEN try_cast(item_sum AS DECIMAL(18, 2)) END AS line_items_total,
           CASE WHEN subtotal IS NULL OR tax IS NULL THEN false
                ELSE subtotal::DECIMAL(20, 2) + tax = total END AS totals_reconcile,
           CASE WHEN item_count = 0 OR subtotal IS NULL THEN false
                WHEN NOT lacks_amount THEN item_sum = subtotal END AS line_items_reconcile,
           list_min([coalesce(score, 0) FOR score IN [
               merchant_confidence, receipt_date_confidence, currency_confidence, subtotal_confidence,
               tax_confidence, total_confidence, payment_method_confidence]]) AS minimum_header_confidence
    FROM typed_headers LEFT JOIN sums USING (source_path)
)
SELECT *,
       string_split(source_path, '/')[-1] AS source_file,
       CASE WHEN extraction_error IS NOT NULL THEN 'extraction_error'
            WHEN merchant || receipt_date || currency || subtotal || tax || total || payment_method IS NULL
                THEN 'missing_required_field'
            WHEN coalesce(item_count, 0) = 0 THEN 'missing_line_items'
            WHEN false IN (totals_reconcile, line_items_reconcile) THEN 'arithmetic_mismatch' END AS fault,
       coalesce(fault, if(minimum_header_confidence >= 0.8, 'ready_for_review', 'low_confidence')) AS validation_status
FROM checks
