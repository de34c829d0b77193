-- uses: forecast_metrics
SELECT t.row_id, t.drug, demand_date, series_position, demand AS actual_demand, best AS model_name, predicted_demand
FROM (
    SELECT *, row_number() OVER (PARTITION BY drug ORDER BY demand_date, row_id) AS series_position,
           (SELECT model_name FROM forecast_metrics WHERE is_best) AS best
    FROM cleaned_records
    WHERE demand_date >= TIMESTAMP '2024-06-01' AND drug IS NOT NULL
    QUALIFY dense_rank() OVER (ORDER BY drug) <= 3
) t LEFT JOIN current_forecasts f ON f.row_id = t.row_id AND f.model_name = best
