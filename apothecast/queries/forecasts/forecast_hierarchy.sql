-- uses: forecast_pairs
SELECT model_name, year_month, ['drug', 'regional', 'national'][grouping(region) + grouping(drug) + 1] AS level_name,
       region, drug, count(*) AS pair_count, sum(predicted_demand) AS predicted_total, sum(demand) AS actual_total
FROM forecast_pairs
GROUP BY model_name, year_month, ROLLUP (region, drug)
