-- uses: lexicon_entries
WITH texts AS (
    SELECT row_id, unnest([1, 2, 3]) AS place, lower(unnest([event_text, market_news, press_release])) AS body
           FROM demand_records
),
hits AS (
    SELECT row_id, place, lexicon, avg(direction) AS score FROM texts
           JOIN lexicon_entries ON contains(body, keyword) GROUP BY ALL
),
scored AS (
    SELECT row_id, lexicon, list(coalesce(score, 0) ORDER BY place) AS scores
    FROM (SELECT row_id, place, unnest((SELECT list(DISTINCT lexicon) FROM lexicon_entries)) AS lexicon FROM texts)
    LEFT JOIN hits USING (row_id, place, lexicon)
    GROUP BY ALL
),
labelled AS (
    SELECT *, list_transform(scores, lambda score: if(
               lexicon LIKE '%demand', ['Reduce', 'Neutral', 'Boost'], ['Negative', 'Neutral', 'Positive']
           )[sign(score) + 2]) AS labels
    FROM scored
)
SELECT *, CASE WHEN labels[1] IN (labels[2], labels[3]) THEN labels[1] WHEN labels[2] = labels[3] THEN labels[2]
       ELSE 'Neutral' END AS vote
FROM labelled
