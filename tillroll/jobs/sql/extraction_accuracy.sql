-- uses: header_comparisons
SELECT schema_version, field, count(*) AS compared_count, count(*) - count(found) AS missing_count,
       count(*) FILTER (correct) AS correct_count, avg(correct::INT) AS accuracy
FROM header_comparisons
GROUP BY ALL
