SELECT row_id, drug,
       coalesce(replace(regexp_replace(age_group, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '!', '1'),
           'Unknown') AS age_group,
       CASE WHEN promotion = 0 THEN 0 ELSE 1 END AS promotion,
       coalesce(region, 'Unknown') AS region, coalesce(season, 'Unknown') AS season,
       coalesce(drug_type, 'Unknown') AS drug_type, coalesce(category, 'Unknown') AS category
FROM demand_records
