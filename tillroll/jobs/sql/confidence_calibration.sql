-- uses: header_comparisons
SELECT field, len([tenth FOR tenth IN range(1, 10) IF confidence >= tenth / 10])::INT AS bucket,
       count(*) AS compared_count, count(*) FILTER (correct) AS correct_count, avg(correct::INT) AS accuracy,
       avg(confidence) AS mean_confidence, avg((confidence - correct::INT) ** 2) AS brier_score
FROM header_comparisons
WHERE found IS NOT NULL
GROUP BY ALL
