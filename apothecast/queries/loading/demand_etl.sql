-- uses: cleaned_records, impute_prescriptions, coerce_measures, etl_sentiment_labels, history_features
SELECT row_id, c.demand_date, c.drug, c.demand, c.region, c.season, month_name, weekday_num, c.promotion,
       p.prescription_volume, c.age_group, m.age, c.drug_type, c.category, event_text, market_news, press_release,
       year_num, month_num, day_of_year, quarter_num, week_of_year,
       s.* EXCLUDE (row_id), h.* EXCLUDE (row_id, drug, demand_date, demand)
FROM cleaned_records c JOIN demand_records USING (row_id) JOIN impute_prescriptions p USING (row_id)
JOIN coerce_measures m USING (row_id) JOIN etl_sentiment_labels s USING (row_id) JOIN history_features h USING (row_id)
