-- uses: latest_records
WITH texts AS (
    SELECT record_id, expense_account AS category,
           unnest(list_concat([merchant], [item.description FOR item IN line_items])) AS printed
    FROM latest_records
    WHERE expense_account LIKE 'Expenses:%'
), counts AS (
    SELECT keyword, category, count(DISTINCT record_id) AS support
    FROM (SELECT *, lower(unnest(regexp_extract_all(printed, '\pL+'))) AS keyword FROM texts)
    GROUP BY ALL
)
SELECT *, (sum(support) OVER word)::BIGINT AS record_count, support / record_count AS share
FROM counts
WINDOW word AS (PARTITION BY keyword)
QUALIFY row_number() OVER (word ORDER BY support DESC, category) = 1 AND support >= 3 AND share >= 0.25
