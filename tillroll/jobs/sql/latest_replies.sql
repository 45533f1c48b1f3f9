-- The latest recommendation reply per receipt and book, as JSON where it is a valid object.
SELECT *,
       CASE WHEN json_type(try_cast(account_recommendation AS JSON)) = 'OBJECT'
            THEN account_recommendation::JSON END AS body
FROM recommendation_replies
QUALIFY row_number() OVER (PARTITION BY receipt_id, book_id ORDER BY replied_at DESC, reply_id DESC) = 1
