-- uses: accepted_files
SELECT receipt_id, count(*) AS file_count, min(file_path) AS kept_path,
       (sum(size_bytes) FILTER (copy_number > 1))::BIGINT AS spare_bytes,
       count(DISTINCT upload_book) AS book_count,
       min(modified_at) AS first_modified_at, max(modified_at) AS last_modified_at
FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id ORDER BY file_path) AS copy_number FROM accepted_files)
GROUP BY receipt_id
HAVING count(*) >= 2
