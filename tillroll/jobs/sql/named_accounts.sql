-- Each latest recommendation with the account that its decision names, and what the chart says about that name.
-- uses: unpack_recommendations
WITH named AS (
    SELECT *, CASE decision WHEN 'existing_account' THEN existing_account
                            WHEN 'new_account' THEN suggested_new_account END AS account
    FROM unpack_recommendations
)
SELECT n.*, a.book_id IS NOT NULL AS known,
       coalesce(regexp_full_match(account, 'Expenses(:[^:]+)+'), false) AS well_formed,
       CASE WHEN decision = 'existing_account' AND known THEN 'reuse'
            WHEN decision = 'new_account' AND well_formed AND NOT known THEN 'create' END AS possible_action
FROM named n LEFT JOIN book_accounts a ON a.book_id = n.book_id AND a.account_name = n.account AND a.active
