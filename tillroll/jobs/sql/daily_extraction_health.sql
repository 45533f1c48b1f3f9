-- uses: checked_receipts
WITH days AS (
    SELECT make_timestamp(epoch_us(ingested_at))::DATE AS ingest_day, count(*) AS file_count,
           count(*) FILTER (validation_status = 'extraction_error') AS error_count,
           count(*) FILTER (validation_status = 'arithmetic_mismatch') AS mismatch_count,
           count(*) FILTER (validation_status = 'ready_for_review') AS ready_count,
           avg(minimum_header_confidence) AS mean_confidence
    FROM checked_receipts
    GROUP BY ingest_day
)
SELECT *, sum(ready_count) OVER seven_days / sum(file_count) OVER seven_days AS ready_rate_7d
FROM days
WINDOW seven_days AS (ORDER BY ingest_day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
