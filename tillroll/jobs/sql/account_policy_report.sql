-- uses: review_queue
SELECT book_id, account_policy, count(receipt_id) AS proposal_count,
       count(*) FILTER (account_action = 'create') AS create_count,
       count(*) FILTER (categorization_account = 'Expenses:Sundries') AS catch_all_count,
       catch_all_count / nullif(proposal_count, 0) AS catch_all_share
FROM book_settings LEFT JOIN review_queue USING (book_id)
GROUP BY book_id, account_policy
