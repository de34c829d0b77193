-- uses: dated_measures
SELECT row_id, drug, demand AS raw_demand, upper_bound,
       CASE WHEN demand IS NOT NULL AND upper_bound IS NOT NULL
           THEN list_sort([0, demand, upper_bound])[2] END AS clipped_demand
FROM dated_measures LEFT JOIN (
    SELECT drug, quantile_cont(demand, 0.95) + 3 * (quantile_cont(demand, 0.95) - quantile_cont(demand,
           0.05)) AS upper_bound
    FROM dated_measures GROUP BY drug
) USING (drug)
