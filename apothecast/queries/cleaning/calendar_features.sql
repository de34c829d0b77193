SELECT row_id, moment AS demand_date, year(moment)::INT AS year_num, month(moment)::INT AS month_num,
       dayofyear(moment)::INT AS day_of_year, quarter(moment)::INT AS quarter_num, week(moment)::INT AS week_of_year,
       (isodow(moment) - 1)::INT AS day_of_week, strftime(moment, '%Y-%m') AS year_month
FROM (
    SELECT row_id, TRY_CAST(trim(demand_date, ' ') AS TIMESTAMP) AS moment
    FROM demand_records
    WHERE regexp_full_match(demand_date, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')
)
WHERE year(moment) BETWEEN 1678 AND 2261
