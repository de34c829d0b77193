-- uses: current_forecasts, cleaned_records
SELECT model_name, predicted_demand, predicted_demand - demand AS miss, c.*
FROM cleaned_records c JOIN current_forecasts USING (row_id)
WHERE demand IS NOT NULL
