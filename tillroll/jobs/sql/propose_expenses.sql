-- uses: amounts_to_cents
WITH judged AS (
    SELECT r.*, cents,
           regexp_replace(merchant, '^[\pZ\t-\r\x{1c}-\x{1f}\x{85}]+|[\pZ\t-\r\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS name,
           coalesce(error, CASE WHEN coalesce(name, '') = '' THEN 'blank_merchant' END) AS problem
    FROM receipt_records r JOIN amounts_to_cents USING (record_id)
    WHERE field = 'total'
)
SELECT record_id, purchase_date, CASE WHEN problem IS NULL THEN name END AS description,
       CASE WHEN problem IS NULL THEN [{'account': expense_account, 'amount': cents},
                                       {'account': payment_account, 'amount': -cents}] END AS postings,
       problem IS NULL AS balanced, problem AS error
FROM judged
