-- uses: cleaned_records
WITH grouped AS (
    SELECT unnest(['drug', 'season']) AS kind, unnest([drug, season]) AS member, demand FROM cleaned_records
           WHERE demand IS NOT NULL
),
quartiles AS (
    SELECT kind, member, count(*) AS value_count, quantile_cont(demand, 0.25) AS q1, median(demand) AS median_demand,
           quantile_cont(demand, 0.75) AS q3
    FROM grouped GROUP BY ALL
),
whiskers AS (
    SELECT q.*, least(any_value(q1), min(demand) FILTER (demand >= q1 - 1.5 * (q3 - q1) - 1e-10)) AS low_whisker,
           greatest(any_value(q3), max(demand) FILTER (demand <= q3 + 1.5 * (q3 - q1) + 1e-10)) AS high_whisker
    FROM quartiles q JOIN grouped USING (kind, member) GROUP BY ALL
)
SELECT w.*, count(*) FILTER (demand NOT BETWEEN low_whisker AND high_whisker) AS outlier_count
FROM whiskers w JOIN grouped USING (kind, member)
GROUP BY ALL
