-- uses: named_accounts
SELECT receipt_id, book_id, recommendation_error, decision, existing_account, suggested_new_account,
       recommendation_confidence,
       CASE WHEN possible_action IS NOT NULL THEN account END AS categorization_account,
       possible_action AS account_action
FROM named_accounts
