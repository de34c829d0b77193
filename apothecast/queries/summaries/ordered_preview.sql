-- uses: cleaned_records
SELECT ordering, row_rank::INT AS row_rank, row_id, drug, demand_date, region, demand
FROM (
    SELECT 'by_date' AS ordering, row_number() OVER (ORDER BY demand_date, row_id) AS row_rank, * FROM cleaned_records
    UNION ALL
    SELECT 'by_drug', row_number() OVER (ORDER BY drug NULLS LAST, demand_date, row_id), * FROM cleaned_records
)
WHERE row_rank <= 3
