-- uses: forecast_pairs
SELECT *, CASE WHEN z_score > 1.96 THEN 'better' WHEN z_score < -1.96 THEN 'worse' ELSE 'undecided' END AS verdict
FROM (
    SELECT incumbent, challenger, region, count(*) AS shared_count,
           sqrt(avg(old)) AS incumbent_rmse, sqrt(avg(new)) AS challenger_rmse, avg(old - new) AS mean_gain,
           CASE WHEN stddev_samp(old - new) >= 1e-6
                THEN avg(old - new) * sqrt(count(*)) / stddev_samp(old - new) END AS z_score
    FROM (
        SELECT a.model_name AS incumbent, b.model_name AS challenger, a.region,
               a.miss * a.miss AS old, b.miss * b.miss AS new
        FROM forecast_pairs a JOIN forecast_pairs b ON a.row_id = b.row_id AND a.model_name <> b.model_name
    )
    GROUP BY GROUPING SETS ((incumbent, challenger, region), (incumbent, challenger))
)
