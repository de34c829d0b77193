-- uses: demand_boxes
SELECT member AS season, list_position(['Spring', 'Summer', 'Fall', 'Autumn', 'Winter'], member) AS season_order,
       * EXCLUDE (kind, member)
FROM demand_boxes
WHERE kind = 'season' AND season_order IS NOT NULL
