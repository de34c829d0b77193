-- uses: cleaned_records
SELECT year_num, count(*) AS row_count, count(DISTINCT drug) AS drug_count, min(demand_date) AS first_date,
       max(demand_date) AS last_date, coalesce(sum(demand), 0) AS total_demand
FROM cleaned_records
GROUP BY year_num
