-- uses: resolve_accounts, latest_records
SELECT book_id, count(*) AS pair_count,
       count(*) FILTER (categorization_account IS NULL) AS unresolved_count,
       count(*) FILTER (categorization_account = expense_account) AS same_count,
       count(*) FILTER (starts_with(categorization_account, expense_account || ':')
                        OR starts_with(expense_account, categorization_account || ':')) AS related_count,
       pair_count - unresolved_count - same_count - related_count AS different_count,
       same_count / nullif(pair_count - unresolved_count, 0) AS agreement
FROM resolve_accounts JOIN latest_records USING (receipt_id, book_id)
WHERE expense_account IS NOT NULL
GROUP BY book_id
