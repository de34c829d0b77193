-- uses: cleaned_records
SELECT drug, count(demand) AS value_count,
       round_even(round(avg(demand) * 100, 9), 0) / 100 AS mean_demand,
       round_even(round(stddev_samp(demand) * 100, 9), 0) / 100 AS std_demand,
       round_even(round(min(demand) * 100, 9), 0) / 100 AS min_demand,
       round_even(round(quantile_cont(demand, 0.25) * 100, 9), 0) / 100 AS q1,
       round_even(round(median(demand) * 100, 9), 0) / 100 AS median_demand,
       round_even(round(quantile_cont(demand, 0.75) * 100, 9), 0) / 100 AS q3,
       round_even(round(max(demand) * 100, 9), 0) / 100 AS max_demand
FROM cleaned_records
WHERE drug IS NOT NULL
GROUP BY drug
