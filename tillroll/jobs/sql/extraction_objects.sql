-- Extraction replies, with the reply as JSON where it is a valid object.
SELECT *, CASE WHEN json_type(try_cast(extracted_receipt AS JSON)) = 'OBJECT' THEN extracted_receipt::JSON END AS body
FROM extraction_replies
