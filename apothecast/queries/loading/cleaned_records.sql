-- uses: clean_codes, calendar_features, clip_demand_outliers
SELECT k.*, c.* EXCLUDE (row_id), clipped_demand AS demand
FROM clean_codes k JOIN calendar_features c USING (row_id) JOIN clip_demand_outliers USING (row_id)
