-- uses: cleaned_records
SELECT region, count(*) AS row_count, avg(demand) AS avg_demand FROM cleaned_records GROUP BY region
