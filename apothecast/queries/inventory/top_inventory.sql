-- uses: inventory_policy
SELECT model_name, (row_number() OVER (PARTITION BY model_name ORDER BY avg_daily_demand DESC, drug,
       region))::INT AS demand_rank,
       * EXCLUDE (model_name, forecast_count)
FROM inventory_policy
QUALIFY demand_rank <= 10
