-- uses: record_amounts
SELECT record_id, ['subtotal', 'tax', 'total'][amount_number] AS field, raw_value, cents, error
FROM record_amounts
WHERE amount_number <= 3
