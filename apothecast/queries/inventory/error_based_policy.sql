-- uses: forecast_pairs
SELECT * EXCLUDE (m, s),
       round_even(round(m * 100, 9), 0) / 100 AS avg_daily_demand,
       round_even(round(s * 100, 9), 0) / 100 AS rmse,
       round_even(round(1.65 * s * sqrt(7), 9), 0) AS safety_stock,
       round_even(round(7 * m + 1.65 * s * sqrt(7), 9), 0) AS reorder_point,
       round_even(round(14 * m, 9), 0) AS optimal_order_qty
FROM (
    SELECT model_name, drug, region, count(*) AS pair_count, avg(predicted_demand) AS m, sqrt(avg(miss * miss)) AS s
    FROM forecast_pairs GROUP BY ALL
)
