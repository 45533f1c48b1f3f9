-- uses: record_amounts
WITH sums AS (
    SELECT record_id, list(cents ORDER BY amount_number) AS amounts,
           try_cast(sum(if(amount_number > 3, cents, 0)) AS BIGINT) AS item_sum,
           arg_min(error, amount_number) AS first_error
    FROM record_amounts
    GROUP BY record_id
), sound AS (
    SELECT record_id, amounts[1] AS subtotal_cents, amounts[2] AS tax_cents, amounts[3] AS total_cents,
           item_sum AS line_items_total_cents, amounts[1]::HUGEINT + amounts[2] = amounts[3] AS totals_reconcile,
           item_sum = amounts[1] AS line_items_reconcile
    FROM sums
    WHERE first_error IS NULL AND item_sum IS NOT NULL
)
SELECT record_id, sound.* EXCLUDE (record_id), coalesce(totals_reconcile AND line_items_reconcile, false) AS valid,
       CASE WHEN total_cents IS NULL THEN coalesce(first_error, 'too_large') END AS error
FROM sums LEFT JOIN sound USING (record_id)
