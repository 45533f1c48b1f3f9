-- The bronze table, without its bytes and the time of ingest.
-- uses: accepted_files
SELECT receipt_id, file_path AS source_path, modified_at AS source_modified_at, size_bytes AS source_size_bytes
FROM accepted_files
