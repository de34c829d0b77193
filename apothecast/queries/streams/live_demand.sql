-- uses: dated_measures
SELECT row_id, drug, demand_date,
       CASE WHEN demand IS NOT NULL THEN list_sort([0, demand, coalesce(fence, 'inf'::DOUBLE)])[2] END AS demand
FROM dated_measures LEFT JOIN (
    SELECT drug, quantile_cont(demand, 0.95) + 3 * (quantile_cont(demand, 0.95) - quantile_cont(demand, 0.05)) AS fence
    FROM dated_measures WHERE demand_date < TIMESTAMP '2024-06-01' GROUP BY drug
) USING (drug)
WHERE drug IS NOT NULL
