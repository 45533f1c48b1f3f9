-- uses: checked_receipts
SELECT to_timestamp(floor(epoch(ingested_at) / 3600) * 3600) AS window_start, validation_status,
       count(*) AS file_count, min(minimum_header_confidence) AS lowest_confidence
FROM checked_receipts
GROUP BY ALL
