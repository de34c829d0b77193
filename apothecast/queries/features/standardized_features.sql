-- uses: feature_matrix
SELECT row_id, split_name,
       (COLUMNS(* EXCLUDE (row_id, split_name, target))
        - avg(COLUMNS(* EXCLUDE (row_id, split_name, target))) FILTER (split_name = 'train') OVER ())
       / coalesce(nullif(stddev_pop(COLUMNS(* EXCLUDE (row_id, split_name, target))) FILTER (split_name = 'train')
           OVER (), 0), 1) AS '\0',
       target
FROM feature_matrix
WHERE EXISTS (FROM feature_matrix WHERE split_name = 'train')
