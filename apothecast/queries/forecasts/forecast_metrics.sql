-- uses: forecast_pairs
SELECT *, model_name <> 'baseline' AND row_number()
       OVER (ORDER BY model_name = 'baseline', rmse, model_name) = 1 AS is_best
FROM (
    SELECT model_name, count(*) AS pair_count,
           round_even(round(avg(abs(miss)) * 100, 9), 0) / 100 AS mae,
           round_even(round(sqrt(avg(miss * miss)) * 100, 9), 0) / 100 AS rmse,
           if(min(demand) = max(demand), (max(abs(miss)) = 0)::INT,
              round_even(round((1 - avg(miss * miss) / var_pop(demand)) * 10000, 9), 0) / 10000) AS r2,
           round_even(round(100 * avg(abs(miss / nullif(demand, 0))) * 100, 9), 0) / 100 AS mape_pct
    FROM forecast_pairs
    GROUP BY model_name
)
