-- uses: accepted_files
SELECT file_path, f.receipt_id, modified_at, a.receipt_id IS NOT NULL AS matched, book_id, assigned_at
FROM accepted_files f
LEFT JOIN receipt_assignments a
  ON a.receipt_id = f.receipt_id AND abs(epoch_us(assigned_at) - epoch_us(modified_at)) <= 3600000000
