-- The landed files that ingest takes, with their content hash.
SELECT *, sha256(content) AS receipt_id
FROM receipt_files
WHERE size_bytes > 0 AND regexp_matches(lower(file_path), '\.(png|jpg|jpeg|pdf)$')
