-- uses: review_queue
WITH described AS (
    SELECT *,
           regexp_replace(merchant, '^[\pZ\t-\r\x{1c}-\x{1f}\x{85}]+|[\pZ\t-\r\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS name
    FROM review_queue
)
SELECT receipt_id, book_id,
       to_json({'date': receipt_date, 'description': name,
                'postings': [{'account': categorization_account, 'amount': amount_cents},
                             {'account': payment_account, 'amount': -amount_cents}]})::VARCHAR AS payload
FROM described
WHERE amount_cents >= 0 AND name <> '' AND categorization_account LIKE 'Expenses:%'
