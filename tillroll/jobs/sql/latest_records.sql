-- The typed records, of which a receipt typed twice keeps the later.
SELECT * FROM receipt_records
QUALIFY receipt_id IS NULL OR row_number() OVER (PARTITION BY receipt_id ORDER BY keyed_at DESC, record_id DESC) = 1
