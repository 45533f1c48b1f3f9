-- Each extracted header beside what a person typed for it, where that is usable.
-- uses: typed_headers, latest_records, amounts_to_cents
WITH typed AS (
    SELECT receipt_id,
           unnest(['merchant', 'transaction_date', 'currency', 'payment_method']) AS field,
           unnest([merchant,
                   try_cast(regexp_extract(purchase_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE)::VARCHAR,
                   currency, payment_method]) AS written
    FROM latest_records
    UNION ALL
    SELECT receipt_id, field, (cents::DECIMAL(24, 0) * 0.01)::VARCHAR
    FROM latest_records JOIN amounts_to_cents USING (record_id)
), extracted AS (
    SELECT source_path, receipt_id, coalesce(extraction_schema_version, 'unknown') AS schema_version,
           unnest(['merchant', 'transaction_date', 'currency', 'subtotal', 'tax', 'total', 'payment_method']) AS field,
           unnest([merchant, receipt_date::VARCHAR, currency, subtotal::VARCHAR, tax::VARCHAR, total::VARCHAR,
                   payment_method]) AS found,
           unnest([merchant_confidence, receipt_date_confidence, currency_confidence, subtotal_confidence,
                   tax_confidence, total_confidence, payment_method_confidence]) AS score
    FROM typed_headers
)
SELECT source_path, schema_version, field, found, coalesce(score, 0) AS confidence,
       trim(regexp_replace(lower(written), '[\pZ\t-\r\x{85}]+', ' ', 'g')) AS expected,
       trim(regexp_replace(lower(found), '[\pZ\t-\r\x{85}]+', ' ', 'g')) IS NOT DISTINCT FROM
           if(field = 'currency' AND expected NOT IN ('usd', 'eur', 'gbp', 'cad', 'aud', 'jpy'), 'other', expected)
           AS correct
FROM extracted JOIN typed USING (receipt_id, field)
WHERE expected <> ''
