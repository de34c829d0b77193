-- uses: split_facts
SELECT split_name, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS row_share, min(demand_date) AS first_date,
       max(demand_date) AS last_date, count(DISTINCT drug) AS drug_count, count(*) - count(demand) AS null_demand_rows,
       median(demand) AS median_demand
FROM split_facts
GROUP BY split_name
