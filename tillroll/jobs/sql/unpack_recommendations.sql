-- uses: latest_replies
SELECT receipt_id, book_id, reply_id,
       body ->> '$.error_message' AS recommendation_error,
       body ->> '$.response.decision.value' AS decision,
       try_cast(body ->> '$.response.decision.confidence_score' AS DOUBLE) AS decision_confidence,
       body ->> '$.response.existing_account.value' AS existing_account,
       try_cast(body ->> '$.response.existing_account.confidence_score' AS DOUBLE) AS existing_account_confidence,
       body ->> '$.response.suggested_new_account.value' AS suggested_new_account,
       try_cast(body ->> '$.response.suggested_new_account.confidence_score' AS DOUBLE)
           AS suggested_new_account_confidence,
       body ->> '$.response.rationale.value' AS rationale,
       least(coalesce(decision_confidence, 0),
             coalesce(CASE decision WHEN 'existing_account' THEN existing_account_confidence
                                    WHEN 'new_account' THEN suggested_new_account_confidence END, 0))
           AS recommendation_confidence
FROM latest_replies
