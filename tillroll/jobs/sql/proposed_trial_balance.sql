-- uses: review_queue
WITH postings AS (
    SELECT book_id, currency, receipt_date, categorization_account AS account, amount_cents AS amount FROM review_queue
    UNION ALL
    SELECT book_id, currency, receipt_date, payment_account, -amount_cents FROM review_queue
), months AS (
    SELECT book_id, currency, account, date_trunc('month', receipt_date)::DATE AS posting_month,
           count(*) AS posting_count,
           coalesce(sum(amount) FILTER (amount > 0), 0)::BIGINT AS debit_cents,
           coalesce(sum(-amount) FILTER (amount < 0), 0)::BIGINT AS credit_cents,
           sum(amount)::BIGINT AS net_cents
    FROM postings
    GROUP BY ALL
)
SELECT *,
       (sum(net_cents) OVER (PARTITION BY book_id, currency, account ORDER BY posting_month))::BIGINT AS running_cents
FROM months
