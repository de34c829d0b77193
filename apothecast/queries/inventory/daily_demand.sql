-- uses: cleaned_records
SELECT drug, region, CAST(demand_date AS date) - DATE '2024-06-01' AS day, greatest(sum(demand), 0) AS demand
FROM cleaned_records
WHERE demand_date >= '2024-06-01'
GROUP BY drug, region, day
