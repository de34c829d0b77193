-- uses: category_codes
WITH codes AS (
    SELECT row_id, fitting, map(list(feature), list(code)) AS code
    FROM (
        SELECT row_id, m.feature, unnest(['once', 'per_split']) AS fitting,
               unnest([code, if(split_name = 'test', refit_code, code)]) AS code
        FROM category_members m JOIN category_codes c ON c.feature = m.feature AND c.member IS NOT DISTINCT
            FROM m.member
    )
    GROUP BY ALL
),
numbers AS (
    SELECT row_id, split_name, year_num, month_num, day_of_year, quarter_num, week_of_year, weekday_num, promotion, age,
           prescription_volume, COLUMNS('^demand_(lag|rolling)_'), demand AS target
    FROM split_facts
),
filled AS (
    SELECT row_id, split_name, coalesce(
               COLUMNS(* EXCLUDE (row_id, split_name))::DOUBLE,
               median(COLUMNS(* EXCLUDE (row_id, split_name))::DOUBLE) OVER (PARTITION BY split_name),
               0
           ) AS '\0'
    FROM numbers
)
SELECT fitting, row_id, split_name, code['drug'] AS drug_code, code['region'] AS region_code,
       code['season'] AS season_code,
       code['drug_type'] AS drug_type_code, code['overall_sentiment'] AS overall_sentiment_code,
       code['category'] AS category_code, filled.* EXCLUDE (row_id, split_name)
FROM filled JOIN codes USING (row_id)
