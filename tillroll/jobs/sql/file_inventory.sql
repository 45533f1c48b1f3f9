-- The accepted files with their names, without the time of ingest.
-- uses: ingest_receipt_files
SELECT source_path, string_split(source_path, '/')[-1] AS source_file, receipt_id, source_size_bytes, source_modified_at
FROM ingest_receipt_files
