-- uses: latest_records
WITH counts AS (
    SELECT book_id, trim(regexp_replace(lower(merchant), '[\pZ\t-\r\x{85}]+', ' ', 'g')) AS merchant_key,
           expense_account, count(*) AS support
    FROM latest_records
    WHERE book_id IS NOT NULL AND expense_account IS NOT NULL AND merchant_key <> ''
    GROUP BY ALL
)
SELECT *, (sum(support) OVER shop)::BIGINT AS record_count, support / record_count AS share
FROM counts
WINDOW shop AS (PARTITION BY book_id, merchant_key)
QUALIFY record_count >= 2 AND row_number() OVER (shop ORDER BY support DESC, expense_account) = 1
