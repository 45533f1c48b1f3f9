-- uses: extraction_objects
WITH lists AS (
    SELECT source_path, receipt_id, json_extract(body, '$.response.line_items[*]') AS items FROM extraction_objects
), items AS (
    SELECT source_path, receipt_id, unnest(items) AS item, generate_subscripts(items, 1)::INT AS item_number FROM lists
)
SELECT source_path, item_number, receipt_id, item ->> '$.description.value' AS description,
       try_cast(regexp_extract(item ->> '$.quantity.value', '^[+-]?[0-9.]+$') AS DECIMAL(18, 3)) AS quantity,
       try_cast(regexp_extract(item ->> '$.unit_price.value', '^[+-]?[0-9.]+$') AS DECIMAL(18, 2)) AS unit_price,
       try_cast(regexp_extract(item ->> '$.line_total.value', '^[+-]?[0-9.]+$') AS DECIMAL(18, 2)) AS line_total,
       try_cast(json_extract(item, '$.description.citation_ids') AS INT[]) AS citation_ids
FROM items
