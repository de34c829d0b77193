SELECT row_id,
       CASE WHEN regexp_full_match(COLUMNS('^(demand|prescription_volume|age)$'),
           ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(TRY_CAST(COLUMNS('^(demand|prescription_volume|age)$') AS DOUBLE))
            THEN TRY_CAST(COLUMNS('^(demand|prescription_volume|age)$') AS DOUBLE) END AS '\1'
FROM demand_records
