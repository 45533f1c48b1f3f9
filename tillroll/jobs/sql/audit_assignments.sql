-- uses: accepted_files
SELECT file_path, receipt_id, upload_book, book_id AS assigned_book,
       CASE WHEN book_id IS NULL THEN 'unassigned' ELSE 'wrong_book' END AS problem
FROM accepted_files LEFT JOIN receipt_assignments USING (receipt_id)
WHERE upload_book IS NOT NULL AND (book_id IS NULL OR book_id <> upload_book)
