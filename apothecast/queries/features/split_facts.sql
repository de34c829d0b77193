-- uses: demand_etl
SELECT *, if(demand_date < TIMESTAMP '2024-06-01', 'train', 'test') AS split_name FROM demand_etl
