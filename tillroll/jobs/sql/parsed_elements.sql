-- One row per element of a parsed document.
-- uses: parsed_objects
SELECT source_path, element_number, try_cast(element ->> '$.id' AS INT) AS id, element ->> '$.content' AS content
FROM (
    SELECT source_path, unnest(elements) AS element, generate_subscripts(elements, 1) AS element_number
    FROM (SELECT source_path, json_extract(body, '$.elements[*]') AS elements FROM parsed_objects)
)
