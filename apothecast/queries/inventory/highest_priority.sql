-- uses: inventory_policy
SELECT model_name, drug, region, reorder_point, count(*) OVER (PARTITION BY model_name) AS policy_count
FROM inventory_policy
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY reorder_point DESC, drug, region) = 1
