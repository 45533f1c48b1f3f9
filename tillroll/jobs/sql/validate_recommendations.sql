-- uses: named_accounts
WITH judged AS (
    SELECT *,
           CASE decision
               WHEN 'existing_account' THEN
                   CASE WHEN NOT known THEN 'existing account is not known to this book'
                        WHEN account NOT LIKE 'Expenses:%'
                            THEN 'receipt categorization account must be an expense account' END
               WHEN 'new_account' THEN
                   CASE WHEN NOT well_formed THEN 'new account must be a non-empty Expenses hierarchy'
                        WHEN known THEN 'suggested account already exists' END
               ELSE 'recommendation is uncertain or uses an unknown decision' END AS error
    FROM named_accounts
)
SELECT receipt_id, book_id, decision, account, CASE WHEN error IS NULL THEN possible_action END AS account_action,
       error IS NULL AS valid, error
FROM judged
