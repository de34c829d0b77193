-- uses: demand_boxes
SELECT member AS drug, * EXCLUDE (kind, member) FROM demand_boxes WHERE kind = 'drug'
