-- uses: checked_receipts
WITH ready AS (
    SELECT receipt_id, merchant_key, currency, total
    FROM checked_receipts
    WHERE validation_status = 'ready_for_review'
    QUALIFY row_number() OVER (PARTITION BY receipt_id ORDER BY source_path) = 1
), shops AS (
    SELECT merchant_key, currency, count(*) AS group_size,
           list(total ORDER BY total)[(count(*) + 1) // 2] AS median_total
    FROM ready
    WHERE merchant_key <> ''
    GROUP BY merchant_key, currency
), spreads AS (
    SELECT merchant_key, currency,
           list_sort(list(abs(total::DECIMAL(20, 2) - median_total)))[(count(*) + 1) // 2]::DECIMAL(20, 2)
               AS median_deviation
    FROM ready JOIN shops USING (merchant_key, currency)
    GROUP BY merchant_key, currency
)
SELECT ready.*, median_total, median_deviation, group_size
FROM ready JOIN shops USING (merchant_key, currency) JOIN spreads USING (merchant_key, currency)
WHERE group_size >= 10 AND median_deviation > 0 AND abs(total::DECIMAL(20, 2) - median_total) > 10 * median_deviation
