-- uses: cleaned_records, demand_drivers
SELECT drug, coalesce(avg(demand) FILTER (demand_driver = 'Boost'), 0) AS boost_demand,
       coalesce(avg(demand) FILTER (demand_driver = 'Neutral'), 0) AS neutral_demand,
       coalesce(avg(demand) FILTER (demand_driver = 'Reduce'), 0) AS reduce_demand
FROM cleaned_records JOIN demand_drivers USING (row_id)
WHERE drug IS NOT NULL
GROUP BY drug
