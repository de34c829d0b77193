-- uses: dated_measures
WITH early AS (SELECT * FROM dated_measures WHERE loaded_at < TIMESTAMP '2025-01-01'),
per_drug AS (
    SELECT drug, median(prescription_volume) AS usual,
           quantile_cont(demand, 0.95) + 3 * (quantile_cont(demand, 0.95) - quantile_cont(demand, 0.05)) AS fence
    FROM early GROUP BY drug
),
clipped AS (
    SELECT row_id, drug, demand_date, coalesce(prescription_volume, usual) AS prescriptions,
           CASE WHEN demand IS NOT NULL AND fence IS NOT NULL THEN list_sort([0, demand, fence])[2] END AS units
    FROM early LEFT JOIN per_drug USING (drug)
)
SELECT row_id, [
           units, prescriptions,
           coalesce(lag(units, 1) OVER series, middle), coalesce(lag(units, 7) OVER series, middle),
           coalesce(lag(units, 14) OVER series, middle), coalesce(lag(units, 30) OVER series, middle),
           coalesce(avg(units) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), middle),
           coalesce(avg(units) OVER (series ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING), middle)
       ] AS measures
FROM (SELECT *, (SELECT median(units) FROM clipped) AS middle FROM clipped)
WINDOW series AS (PARTITION BY drug ORDER BY demand_date, row_id)
