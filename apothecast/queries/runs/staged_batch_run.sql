-- uses: cleaned_records, monthly_demand_summary, rolling_inventory_policy, text_report
SELECT 'drug_demand' AS output_name, count(*) AS row_count FROM cleaned_records
UNION ALL SELECT 'monthly_agg', count(*) FROM monthly_demand_summary
UNION ALL SELECT 'inventory_recommendations', count(*) FROM rolling_inventory_policy
UNION ALL SELECT 'model_metrics', 3
UNION ALL SELECT 'text_report', count(*) FROM text_report
