-- uses: checked_receipts
SELECT source_path, receipt_id, merchant, total, validation_status,
       CASE WHEN validation_status = 'ready_for_review' THEN 'ready' ELSE 'blocked' END AS route
FROM checked_receipts
