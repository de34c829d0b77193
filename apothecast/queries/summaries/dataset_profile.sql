-- uses: demand_etl
SELECT count(*) AS row_count, 32 AS column_count, coalesce(sum(gaps), 0)::BIGINT AS null_cells,
       count(DISTINCT drug) AS drug_count, min(demand_date) AS first_date, max(demand_date) AS last_date
FROM (SELECT drug, demand_date, 32 - list_count([UNPACK(COLUMNS(*)::VARCHAR)]) AS gaps FROM demand_etl)
