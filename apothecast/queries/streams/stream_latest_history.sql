-- uses: live_demand
SELECT * EXCLUDE (newest), newest[1] AS demand_lag_1, newest[7] AS demand_lag_7, newest[14] AS demand_lag_14,
       newest[30] AS demand_lag_30, list_avg(newest[:7]) AS demand_rolling_7d,
       list_avg(newest[:30]) AS demand_rolling_30d
FROM (
    SELECT drug, count(*) AS row_count, max(demand_date) AS last_date,
           last(row_id ORDER BY demand_date, row_id) AS last_row_id,
           list(demand ORDER BY demand_date DESC, row_id DESC) AS newest
    FROM live_demand GROUP BY drug
)
