-- uses: clip_demand_outliers, coerce_measures
SELECT r.drug, count(*) AS row_count, count(*) - count(c.row_id) AS bad_dates,
       count(c.row_id) FILTER (r.demand IS NULL) AS null_demand,
       count(c.row_id) FILTER (r.demand IS NOT NULL AND m.demand IS NULL) AS junk_demand,
       count(c.row_id) FILTER (m.demand < 0) AS negative_demand,
       count(c.row_id) FILTER (m.demand - upper_bound > 1e-6) AS spikes,
       count(c.row_id) FILTER (m.prescription_volume IS NULL) AS missing_prescriptions,
       count(c.row_id) FILTER (contains(age_group, '!')) AS mistyped_age_groups,
       count(c.row_id) - count(DISTINCT (
           demand_date, r.demand, region, season, month_name, weekday_num, promotion, r.prescription_volume,
           age_group, r.age, drug_type, category, event_text, market_news, press_release
       )) FILTER (c.row_id IS NOT NULL) AS repeated_rows
FROM demand_records r JOIN coerce_measures m ON m.row_id = r.row_id
    LEFT JOIN clip_demand_outliers c ON c.row_id = r.row_id
GROUP BY r.drug
