-- uses: checked_receipts
SELECT source_path, source_file, extraction_schema_version AS schema_version, merchant, merchant_confidence,
       try_cast(json_extract(body, '$.response.merchant.citation_ids') AS INT[]) AS merchant_citations,
       total, total_confidence, extraction_error
FROM checked_receipts
