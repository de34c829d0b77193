-- uses: combined_texts
SELECT *, (up_hits - down_hits) / (up_hits + down_hits) AS score,
       ['Down', 'Neutral', 'Up'][sign(up_hits - down_hits) + 2] AS label
FROM (
    SELECT row_id, list_name, (count(*) FILTER (side = 'up'))::INT AS up_hits,
           (count(*) FILTER (side = 'down'))::INT AS down_hits
    FROM combined_texts JOIN keyword_lists ON contains(lower(combined_text), lower(keyword))
    WHERE keyword <> '' AND side IN ('up', 'down')
    GROUP BY ALL
)
