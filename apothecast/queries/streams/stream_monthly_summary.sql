-- uses: live_demand
SELECT drug, year(demand_date)::INT AS year_num, month(demand_date)::INT AS month_num, count(*) AS row_count,
       coalesce(sum(demand), 0) AS total_demand, avg(demand) AS avg_demand, max(demand) AS max_demand,
       stddev_samp(demand) AS std_demand
FROM live_demand
GROUP BY ALL
