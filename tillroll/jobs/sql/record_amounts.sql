-- Every amount of every typed record as exact cents or an error: subtotal, tax, total and then the items.
WITH lists AS (
    SELECT record_id, list_concat([subtotal, tax, total], [item.line_total FOR item IN line_items]) AS amounts
    FROM receipt_records
), texts AS (
    SELECT record_id, generate_subscripts(amounts, 1) AS amount_number, unnest(amounts) AS raw_value FROM lists
), matched AS (
    SELECT *,
           replace(regexp_replace(raw_value, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g'), '_', '') AS bare,
           regexp_extract(bare, '^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$',
                          ['sign', 'whole', 'fraction', 'exponent']) AS part
    FROM texts
), parts AS (
    SELECT *,
           ltrim(part.whole || part.fraction, '0') AS digits,
           coalesce(try_cast(part.exponent AS DOUBLE), 0) + 2 - length(part.fraction) + length(digits) AS cent_digits
    FROM matched
), judged AS (
    SELECT *,
           try_cast('0' || rpad(digits, least(greatest(cent_digits, 0), 30)::INT, '0') AS BIGINT) AS whole_cents,
           CASE WHEN regexp_full_match(bare, '(?i)[+-]?(nan|snan|inf|infinity)') THEN 'negative_or_not_finite'
                WHEN coalesce(part.whole || part.fraction, '') = '' THEN 'invalid_amount'
                WHEN digits = '' THEN NULL
                WHEN part.sign = '-' THEN 'negative_or_not_finite'
                WHEN length(rtrim(digits, '0')) > cent_digits THEN 'fraction_of_cent'
                WHEN whole_cents IS NULL THEN 'too_large' END AS error
    FROM parts
)
SELECT record_id, amount_number, raw_value, CASE WHEN error IS NULL THEN whole_cents END AS cents, error FROM judged
