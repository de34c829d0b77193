-- uses: forecast_pairs
SELECT *, max(rmse) FILTER (model_name = 'baseline') OVER (PARTITION BY drug) AS baseline_rmse
FROM (
    SELECT drug, model_name, count(*) AS pair_count, round_even(round(sqrt(avg(miss * miss)) * 100, 9), 0) / 100 AS rmse
    FROM forecast_pairs GROUP BY ALL
)
QUALIFY model_name <> 'baseline' AND row_number() OVER (PARTITION BY drug ORDER BY model_name = 'baseline', rmse,
    model_name) = 1
