-- uses: forecast_pairs
SELECT model_name, segment_kind, segment, count(*) AS pair_count, avg(miss) AS mean_error, avg(abs(miss)) AS mae,
       sqrt(avg(miss * miss)) AS rmse, 100 * avg(abs(miss / nullif(demand, 0))) AS mape_pct
FROM (
    SELECT *, unnest(['age_group', 'promotion', 'region']) AS segment_kind,
           unnest([age_group, promotion::VARCHAR, region]) AS segment
    FROM forecast_pairs
)
GROUP BY ALL
