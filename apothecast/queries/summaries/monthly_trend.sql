-- uses: cleaned_records
WITH cells AS (SELECT year_month, drug, avg(demand) AS avg_demand FROM cleaned_records WHERE drug IS NOT NULL
    GROUP BY ALL)
SELECT year_month, drug, avg_demand
FROM (SELECT drug, unnest((SELECT list(DISTINCT year_month) FROM cells)) AS year_month
    FROM (SELECT DISTINCT drug FROM cells))
LEFT JOIN cells USING (year_month, drug)
