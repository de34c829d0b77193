-- uses: calendar_features, coerce_measures
SELECT row_id, r.drug, c.demand_date, m.demand, m.prescription_volume, r.loaded_at
FROM demand_records r JOIN calendar_features c USING (row_id) JOIN coerce_measures m USING (row_id)
