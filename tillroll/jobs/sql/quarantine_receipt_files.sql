-- uses: accepted_files
SELECT file_path, upload_book, size_bytes,
       CASE WHEN regexp_matches(file_path, '\.[^./]*$') THEN lower(string_split(file_path, '.')[-1]) END AS extension,
       CASE WHEN size_bytes > 0 THEN 'unsupported_type' ELSE 'empty_file' END AS reason
FROM receipt_files ANTI JOIN accepted_files USING (file_path)
