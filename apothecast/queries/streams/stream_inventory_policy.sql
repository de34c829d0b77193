-- uses: inventory_policy
SELECT * FROM inventory_policy
