-- uses: file_contexts, normalize_line_items
WITH items AS (
    SELECT source_path,
           string_agg('{' || concat_ws(',',
               '"description":' || to_json(description), '"quantity":' || quantity, '"unit_price":' || unit_price,
               '"line_total":' || line_total, '"citation_ids":' || to_json(citation_ids)) || '}',
               ',' ORDER BY item_number) AS items_text
    FROM normalize_line_items
    GROUP BY source_path
), charts AS (
    SELECT book_id,
           string_agg('{' || concat_ws(',',
               '"account_name":' || to_json(account_name), '"account_type":' || to_json(account_type),
               '"description":' || to_json(description)) || '}', ',' ORDER BY account_name) AS chart_text
    FROM book_accounts
    WHERE active
    GROUP BY book_id
)
SELECT source_path, receipt_id, book_id, context_error,
       'Receipt data:' || chr(10)
       || '{"merchant":' || to_json(merchant) || ',"transaction_date":"' || receipt_date
       || '","currency":' || to_json(currency) || ',"subtotal":' || subtotal || ',"tax":' || tax
       || ',"total":' || total || ',"payment_method":' || to_json(payment_method)
       || ',"line_items":[' || items_text || ']}' || chr(10)
       || 'Book settings:' || chr(10)
       || '{' || concat_ws(',', '"account_policy":' || to_json(account_policy),
                           '"default_payment_account":' || to_json(default_payment_account)) || '}' || chr(10)
       || 'Available accounts:' || chr(10) || '[' || chart_text || ']' AS recommendation_context
FROM file_contexts JOIN items USING (source_path) LEFT JOIN charts USING (book_id)
WHERE validation_status = 'ready_for_review'
