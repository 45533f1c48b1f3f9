-- uses: quarantine_receipt_files
SELECT make_timestamp(epoch_us(modified_at))::DATE AS update_day,
       count(*) AS file_count,
       count(*) FILTER (reason = 'empty_file') AS empty_count,
       count(*) FILTER (reason = 'unsupported_type') AS dropped_count,
       CASE WHEN empty_count > 0 THEN 'failed' ELSE 'committed' END AS outcome,
       CASE WHEN empty_count > 0 THEN 0 ELSE file_count - dropped_count END AS stored_count,
       min(file_path) FILTER (reason = 'empty_file') AS first_empty_path
FROM receipt_files LEFT JOIN quarantine_receipt_files USING (file_path)
GROUP BY update_day
