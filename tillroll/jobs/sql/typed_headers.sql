-- Extraction replies with their seven typed headers and scores.
-- uses: extraction_objects
WITH written AS (
    SELECT *, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)' AS plain,
           trim(body ->> '$.response.transaction_date.value') AS date_text,
           regexp_extract_all(date_text, '[0-9]+') AS date_parts,
           body ->> '$.response.subtotal.value' AS subtotal_text,
           body ->> '$.response.tax.value' AS tax_text,
           body ->> '$.response.total.value' AS total_text
    FROM extraction_objects
)
SELECT *,
       body ->> '$.error_message' AS extraction_error,
       body ->> '$.metadata.version' AS extraction_schema_version,
       body ->> '$.response.merchant.value' AS merchant,
       trim(regexp_replace(lower(merchant), '[\pZ\t-\r\x{85}]+', ' ', 'g')) AS merchant_key,
       CASE WHEN regexp_full_match(date_text, '(?s)[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?')
            THEN try_cast(concat_ws('-', date_parts[1], coalesce(date_parts[2], '1'), coalesce(date_parts[3], '1'))
                          AS DATE) END AS receipt_date,
       body ->> '$.response.currency.value' AS currency,
       CASE WHEN regexp_full_match(subtotal_text, plain) THEN try_cast(subtotal_text AS DECIMAL(18, 2)) END AS subtotal,
       CASE WHEN regexp_full_match(tax_text, plain) THEN try_cast(tax_text AS DECIMAL(18, 2)) END AS tax,
       CASE WHEN regexp_full_match(total_text, plain) THEN try_cast(total_text AS DECIMAL(18, 2)) END AS total,
       body ->> '$.response.payment_method.value' AS payment_method,
       try_cast(body ->> '$.response.merchant.confidence_score' AS DOUBLE) AS merchant_confidence,
       try_cast(body ->> '$.response.transaction_date.confidence_score' AS DOUBLE) AS receipt_date_confidence,
       try_cast(body ->> '$.response.currency.confidence_score' AS DOUBLE) AS currency_confidence,
       try_cast(body ->> '$.response.subtotal.confidence_score' AS DOUBLE) AS subtotal_confidence,
       try_cast(body ->> '$.response.tax.confidence_score' AS DOUBLE) AS tax_confidence,
       try_cast(body ->> '$.response.total.confidence_score' AS DOUBLE) AS total_confidence,
       try_cast(body ->> '$.response.payment_method.confidence_score' AS DOUBLE) AS payment_method_confidence
FROM written
