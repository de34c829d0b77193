-- uses: cleaned_records
SELECT drug, total_demand, total_demand / everything AS demand_share,
       CASE WHEN larger / everything < 0.8 THEN 'A' WHEN larger / everything < 0.95 THEN 'B'
           ELSE 'C' END AS volume_class,
       variation,
       CASE WHEN variation < 0.5 THEN 'X' WHEN variation < 1 THEN 'Y' WHEN variation >= 1
           THEN 'Z' END AS variability_class
FROM (
    SELECT *, sum(total_demand) OVER () AS everything,
           sum(total_demand) OVER (ORDER BY round(total_demand, 6) DESC, drug) - total_demand AS larger
    FROM (SELECT drug, sum(demand) AS total_demand, stddev_samp(demand) / avg(demand) AS variation
        FROM cleaned_records GROUP BY drug)
    WHERE total_demand > 0
)
