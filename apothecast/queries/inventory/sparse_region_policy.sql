-- uses: position_spread
SELECT * EXCLUDE (m, s),
       round_even(round(m * 100, 9), 0) / 100 AS avg_daily_demand,
       round_even(round(s * 100, 9), 0) / 100 AS std_daily_demand,
       round_even(round(1.65 * s * sqrt(7), 9), 0) AS safety_stock,
       round_even(round(7 * m + 1.65 * s * sqrt(7), 9), 0) AS reorder_point,
       round_even(round(14 * m, 9), 0) AS optimal_order_qty
FROM (
    SELECT model_name, drug, region, forecast_count, forecast_count < 7 AS low_confidence,
           if(low_confidence, pooled_m, own.m) AS m, if(low_confidence, pooled_s, own.s) AS s
    FROM position_spread own JOIN (
        SELECT model_name, drug, avg(predicted_demand) AS pooled_m,
               coalesce(stddev_samp(predicted_demand), 0) AS pooled_s
        FROM current_forecasts WHERE region IS NOT NULL GROUP BY ALL
    ) USING (model_name, drug)
)
