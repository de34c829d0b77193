-- uses: history_features, impute_prescriptions, measures_before_refresh
SELECT row_id, if(measures IS NULL, 'inserted', 'updated') AS change_kind, h.drug, demand, prescription_volume,
       demand_lag_1, demand_lag_7, demand_lag_14, demand_lag_30, demand_rolling_7d, demand_rolling_30d
FROM history_features h JOIN impute_prescriptions USING (row_id) LEFT JOIN measures_before_refresh USING (row_id)
WHERE measures IS NULL OR list_bool_or(list_transform(
    [demand, prescription_volume, demand_lag_1, demand_lag_7, demand_lag_14, demand_lag_30, demand_rolling_7d,
        demand_rolling_30d],
    lambda fresh, n: coalesce(abs(fresh - measures[n]) > 1e-6, (fresh IS NULL) <> (measures[n] IS NULL))
))
