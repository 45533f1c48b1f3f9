-- uses: checked_receipts, normalize_line_items
WITH mispriced AS (
    SELECT source_path, count(*) AS items, min(item_number) AS first_mispriced
    FROM normalize_line_items
    WHERE round(quantity::DECIMAL(20, 3) * unit_price, 2) <> line_total
    GROUP BY source_path
)
SELECT source_path, receipt_id, validation_status,
       (total::DECIMAL(20, 2) - subtotal - tax)::DECIMAL(20, 2) AS header_gap,
       (line_items_total::DECIMAL(20, 2) - subtotal)::DECIMAL(20, 2) AS items_gap,
       coalesce(items, 0)::INT AS mispriced_count, first_mispriced
FROM checked_receipts LEFT JOIN mispriced USING (source_path)
WHERE header_gap <> 0 OR items_gap <> 0 OR items > 0
