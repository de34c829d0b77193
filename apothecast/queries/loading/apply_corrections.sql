SELECT * EXCLUDE (changed_at, change_kind)
FROM (
    SELECT * EXCLUDE (loaded_at) FROM demand_records
    UNION ALL BY NAME
    SELECT * FROM demand_corrections WHERE change_kind IN ('upsert', 'delete')
)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC NULLS LAST, correction_id DESC) = 1
    AND change_kind IS DISTINCT FROM 'delete'
