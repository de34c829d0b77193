-- uses: clip_demand_outliers, calendar_features
SELECT row_id, drug, demand_date, demand,
       coalesce(lag(demand, 1) OVER series, middle) AS demand_lag_1,
       coalesce(lag(demand, 7) OVER series, middle) AS demand_lag_7,
       coalesce(lag(demand, 14) OVER series, middle) AS demand_lag_14,
       coalesce(lag(demand, 30) OVER series, middle) AS demand_lag_30,
       coalesce(avg(demand) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), middle) AS demand_rolling_7d,
       coalesce(avg(demand) OVER (series ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING), middle) AS demand_rolling_30d
FROM (
    SELECT row_id, drug, demand_date, clipped_demand AS demand,
           (SELECT median(clipped_demand) FROM clip_demand_outliers) AS middle
    FROM clip_demand_outliers JOIN calendar_features USING (row_id)
)
WINDOW series AS (PARTITION BY drug ORDER BY demand_date, row_id)
