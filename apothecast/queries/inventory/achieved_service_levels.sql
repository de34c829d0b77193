-- uses: inventory_policy, daily_demand
SELECT model_name, drug, region, reorder_point, count(first_day) AS lead_times,
       count(first_day) FILTER (needed > reorder_point + 1e-6) AS stock_outs,
       1 - stock_outs / nullif(lead_times, 0) AS service_level
FROM (
    SELECT model_name, p.drug, p.region, reorder_point, first_day, coalesce(sum(demand), 0) AS needed
    FROM inventory_policy p
    LEFT JOIN (SELECT unnest(range(max(day) - 5)) AS first_day FROM daily_demand) ON true
    LEFT JOIN daily_demand d ON d.drug = p.drug AND d.region = p.region AND day BETWEEN first_day AND first_day + 6
    GROUP BY model_name, p.drug, p.region, reorder_point, first_day
)
GROUP BY model_name, drug, region, reorder_point
