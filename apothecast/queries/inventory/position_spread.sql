-- uses: current_forecasts
SELECT model_name, drug, region, count(*) AS forecast_count, avg(predicted_demand) AS m,
       coalesce(stddev_samp(predicted_demand), 0) AS s
FROM current_forecasts
WHERE drug IS NOT NULL AND region IS NOT NULL
GROUP BY ALL
