-- uses: review_queue
WITH requests AS (
    SELECT book_id, categorization_account AS account_name, count(*) AS receipt_count,
           min(ingested_at) AS first_ingested_at
    FROM review_queue
    WHERE account_action = 'create'
    GROUP BY ALL
)
SELECT book_id, r.account_name, receipt_count, first_ingested_at,
       count(*) FILTER (NOT active AND a.account_name = r.account_name) > 0 AS reopens,
       arg_max(a.account_name, length(a.account_name))
           FILTER (active AND starts_with(r.account_name, a.account_name || ':')) AS nearest_parent,
       min(a.account_name)
           FILTER (active AND lower(trim(a.account_name, ' ')) = lower(trim(r.account_name, ' '))) AS lookalike
FROM requests r LEFT JOIN book_accounts a USING (book_id)
GROUP BY ALL
