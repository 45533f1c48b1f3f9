-- uses: typed_headers, parsed_objects, parsed_elements
WITH claims AS (
    SELECT source_path, receipt_id, body,
           unnest(['merchant', 'subtotal', 'tax', 'total', 'payment_method']) AS field,
           unnest([merchant, NULL, NULL, NULL, payment_method]) AS name,
           unnest([NULL, subtotal, tax, total, NULL]) AS amount
    FROM typed_headers
), cited AS (
    SELECT *, try_cast(json_extract(body, '$.response.' || field || '.citation_ids') AS INT[]) AS ids
    FROM claims
    WHERE name IS NOT NULL OR amount IS NOT NULL
), evidence AS (
    SELECT source_path, field,
           bool_or(contains(content, name)
                   OR try_cast(replace(regexp_extract(content, '[0-9,.]+$'), ',', '') AS DECIMAL(38, 12)) = abs(amount))
               AS supports
    FROM cited JOIN parsed_elements USING (source_path)
    WHERE list_contains(ids, id)
    GROUP BY ALL
)
SELECT source_path, field, c.receipt_id,
       CASE WHEN json_type(p.body, '$.elements') IS DISTINCT FROM 'ARRAY' THEN 'no_document'
            WHEN coalesce(len(ids), 0) = 0 THEN 'uncited'
            WHEN e.source_path IS NULL THEN 'dangling'
            WHEN supports THEN 'supported'
            ELSE 'unsupported' END AS verdict
FROM cited c LEFT JOIN parsed_objects p USING (source_path) LEFT JOIN evidence e USING (source_path, field)
