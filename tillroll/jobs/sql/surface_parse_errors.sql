-- uses: parsed_objects
SELECT source_path, receipt_id, body IS NOT NULL AS readable, body ->> '$.metadata.version' AS parser_version,
       CASE WHEN json_type(body, '$.error_status') IN ('OBJECT', 'ARRAY')
            THEN json_normalize(json_extract(body, '$.error_status'))::VARCHAR
            ELSE body ->> '$.error_status' END AS parse_error,
       CASE WHEN json_type(body, '$.elements') = 'ARRAY'
            THEN json_array_length(body, '$.elements')::INT END AS element_count
FROM parsed_objects
