-- uses: review_queue, typed_headers
SELECT book_id, q.currency, merchant_key,
       row_number() OVER (PARTITION BY book_id, q.currency ORDER BY sum(amount_cents) DESC, merchant_key)::INT
           AS spend_rank,
       sum(amount_cents)::BIGINT AS spend_cents, count(*) AS receipt_count, max(q.receipt_date) AS last_purchase
FROM review_queue q JOIN typed_headers USING (source_path)
WHERE merchant_key <> ''
GROUP BY book_id, q.currency, merchant_key
QUALIFY spend_rank <= 5
