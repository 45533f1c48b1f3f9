-- uses: review_queue
WITH levels AS (
    SELECT *, generate_subscripts(segments, 1)::INT AS depth
    FROM (SELECT *, string_split(categorization_account, ':') AS segments FROM review_queue)
)
SELECT book_id, currency, array_to_string(segments[:depth], ':') AS account, depth,
       sum(if(depth = len(segments), amount_cents, 0))::BIGINT AS own_cents,
       sum(amount_cents)::BIGINT AS total_cents, count(*) AS receipt_count
FROM levels
GROUP BY ALL
