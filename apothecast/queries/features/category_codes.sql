-- uses: category_members
SELECT *,
       if(train_rows > 0, row_number() OVER (PARTITION BY feature, train_rows > 0 ORDER BY member NULLS LAST) - 1,
          count(*) FILTER (train_rows > 0) OVER (PARTITION BY feature))::INT AS code,
       if(test_rows > 0, row_number() OVER (PARTITION BY feature, test_rows > 0 ORDER BY member NULLS LAST) - 1,
           NULL)::INT AS refit_code
FROM (
    SELECT feature, member, count(*) FILTER (split_name = 'train') AS train_rows,
           count(*) FILTER (split_name = 'test') AS test_rows
    FROM category_members GROUP BY ALL
)
