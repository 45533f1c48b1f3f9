-- The keyword decision for each ready file, without its score and rationale.
-- uses: attach_book_context, checked_receipts, normalize_line_items
WITH texts AS (
    SELECT source_path, merchant AS printed FROM checked_receipts
    UNION ALL
    SELECT source_path, description FROM normalize_line_items
), words AS (
    SELECT source_path, lower(unnest(regexp_extract_all(printed, '\pL+'))) AS word FROM texts
), winners AS (
    SELECT source_path, category
    FROM words JOIN category_keywords ON word = lower(keyword)
    GROUP BY source_path, category
    QUALIFY row_number() OVER (PARTITION BY source_path ORDER BY count(DISTINCT word) DESC, category) = 1
), placed AS (
    SELECT c.*, category,
           (SELECT arg_max(account_name, length(account_name)) FROM book_accounts a
            WHERE a.book_id = c.book_id AND active AND starts_with(account_name, 'Expenses:')
              AND starts_with(category || ':', account_name || ':')) AS closest
    FROM attach_book_context c LEFT JOIN winners w ON w.source_path = c.source_path AND context_error IS NULL
)
SELECT source_path, receipt_id, book_id, context_error,
       CASE WHEN closest IS NOT NULL THEN 'existing_account'
            WHEN category IS NOT NULL THEN 'new_account'
            WHEN context_error IS NULL THEN 'uncertain' END AS decision,
       closest AS existing_account,
       CASE WHEN closest IS NULL THEN category END AS suggested_new_account
FROM placed
