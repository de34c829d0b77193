SELECT model_name, row_id, forecast_id, issued_at, drug, region,
       if(model_name = 'baseline', predicted_demand, greatest(predicted_demand, 0)) AS predicted_demand
FROM forecast_log
WHERE isfinite(forecast_log.predicted_demand)
QUALIFY row_number() OVER (PARTITION BY model_name, row_id ORDER BY issued_at DESC, forecast_id DESC) = 1
