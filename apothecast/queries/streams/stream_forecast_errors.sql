-- uses: dated_measures
SELECT DISTINCT forecast_id, model_name, row_id, r.drug, demand_date, predicted_demand, demand AS actual_demand,
       predicted_demand - demand AS forecast_error, (demand_date::DATE - issued_at::DATE)::INT AS lead_days
FROM forecast_log JOIN dated_measures r USING (row_id)
WHERE isfinite(predicted_demand) AND demand IS NOT NULL
