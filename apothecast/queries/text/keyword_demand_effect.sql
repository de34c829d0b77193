-- uses: cleaned_records, lexicon_entries
SELECT keyword, if(direction = 1, 'Boost', 'Reduce') AS side, count(*) FILTER (hit) AS hit_rows,
       count(DISTINCT drug) FILTER (hit) AS drug_count, avg(demand) FILTER (hit) AS avg_demand_with,
       avg(demand) FILTER (NOT hit) AS avg_demand_without
FROM (
    SELECT entry.keyword, entry.direction, drug, demand, contains(lines, entry.keyword) AS hit
    FROM (
        SELECT c.drug, c.demand, lower(concat_ws(chr(10), event_text, market_news, press_release)) AS lines,
               unnest((SELECT list(DISTINCT e) FROM lexicon_entries e WHERE lexicon = 'demand')) AS entry
        FROM cleaned_records c JOIN demand_records USING (row_id)
    )
)
GROUP BY ALL
