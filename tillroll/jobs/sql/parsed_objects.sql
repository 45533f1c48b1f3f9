-- Parser replies, with the document as JSON where it is a valid object.
SELECT *, CASE WHEN json_type(try_cast(parsed_document AS JSON)) = 'OBJECT' THEN parsed_document::JSON END AS body
FROM parser_replies
