-- uses: checked_receipts
WITH population AS (
    SELECT receipt_id, source_path, date_trunc('month', make_timestamp(epoch_us(ingested_at)))::DATE AS ingest_month,
           validation_status
    FROM checked_receipts
    QUALIFY row_number() OVER (PARTITION BY receipt_id ORDER BY source_path) = 1
)
SELECT *, count(*) OVER stratum AS stratum_size, stratum_size / least(stratum_size, 20) AS weight
FROM population
WINDOW stratum AS (PARTITION BY ingest_month, validation_status)
QUALIFY row_number() OVER (stratum ORDER BY receipt_id) <= 20
