WITH gaps AS (
    SELECT *, epoch_us(modified_at) - lag(epoch_us(modified_at)) OVER uploads AS gap
    FROM receipt_files
    WHERE upload_book IS NOT NULL
    WINDOW uploads AS (PARTITION BY upload_book ORDER BY modified_at, file_path)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 600000000) OVER (PARTITION BY upload_book ORDER BY modified_at, file_path) AS burst
    FROM gaps
)
SELECT upload_book, min(modified_at) AS first_at, max(modified_at) AS last_at,
       count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes
FROM numbered
GROUP BY upload_book, burst
