-- uses: cleaned_records
WITH means AS (
    SELECT drug, promotion, count(*) AS row_count, avg(demand) AS avg_demand
    FROM cleaned_records WHERE demand IS NOT NULL GROUP BY ALL
)
SELECT own.*, other.avg_demand AS other_avg_demand, own.avg_demand / nullif(other.avg_demand, 0) AS demand_ratio
FROM means own LEFT JOIN means other ON other.drug = own.drug AND other.promotion = 1 - own.promotion
