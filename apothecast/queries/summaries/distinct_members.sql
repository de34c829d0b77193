-- uses: cleaned_records
SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY member) AS member_rank
FROM (SELECT 'drug' AS column_name, drug AS member FROM cleaned_records UNION SELECT 'season', season
    FROM cleaned_records)
WHERE member IS NOT NULL
