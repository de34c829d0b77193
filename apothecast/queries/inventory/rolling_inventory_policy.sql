-- uses: history_features, clean_codes
SELECT * EXCLUDE (m, s),
       round_even(round(m * 100, 9), 0) / 100 AS avg_daily_demand,
       round_even(round(s * 100, 9), 0) / 100 AS std_daily_demand,
       round_even(round(1.65 * s * sqrt(7), 9), 0) AS safety_stock,
       round_even(round(7 * m + 1.65 * s * sqrt(7), 9), 0) AS reorder_point,
       round_even(round(14 * m, 9), 0) AS optimal_order_qty
FROM (
    SELECT h.drug, region, count(*) AS forecast_count, avg(demand_rolling_7d) AS m,
           coalesce(stddev_samp(demand_rolling_7d), 0) AS s
    FROM history_features h JOIN clean_codes USING (row_id)
    WHERE demand_date >= TIMESTAMP '2024-06-01' AND h.drug IS NOT NULL
    GROUP BY ALL
)
