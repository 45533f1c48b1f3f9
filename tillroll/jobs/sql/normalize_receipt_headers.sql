-- uses: typed_headers
SELECT source_path, receipt_id, extraction_error, extraction_schema_version, merchant, merchant_confidence,
       receipt_date, receipt_date_confidence, currency, currency_confidence, subtotal, subtotal_confidence,
       tax, tax_confidence, total, total_confidence, payment_method, payment_method_confidence
FROM typed_headers
