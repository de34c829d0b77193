-- uses: feature_matrix
WITH readings AS (
    SELECT feature, x, split_name = 'train' AS training
    FROM (UNPIVOT (SELECT COLUMNS(lambda name: name NOT LIKE '%code') FROM feature_matrix)
          ON COLUMNS(* EXCLUDE (row_id, split_name)) INTO NAME feature VALUE x)
),
gaps AS (
    SELECT *, sum(training::INT) OVER so_far / nullif(sum(training::INT) OVER whole, 0)
              - sum(1 - training::INT) OVER so_far / nullif(sum(1 - training::INT) OVER whole, 0) AS gap
    FROM readings
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY round(x, 6))
)
SELECT feature, avg(x) FILTER (training) AS train_mean, avg(x) FILTER (NOT training) AS test_mean,
       max(abs(gap)) AS ks_distance
FROM gaps
GROUP BY feature
