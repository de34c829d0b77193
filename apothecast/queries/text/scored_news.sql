-- uses: lexicon_entries
SELECT * EXCLUDE (pull), ['Negative', 'Neutral', 'Positive'][sign(score) + 2] AS sentiment,
       ['Reduce', 'Neutral', 'Boost'][sign(pull) + 2] AS demand_driver
FROM (
    SELECT news_id, published_at, received_at, channel, drugs,
           coalesce(avg(direction) FILTER (lexicon = 'full'), 0) AS score,
           coalesce(avg(direction) FILTER (lexicon = 'demand'), 0) AS pull
    FROM (SELECT DISTINCT * REPLACE (lower(body) AS body) FROM news_feed)
        LEFT JOIN lexicon_entries ON contains(body, keyword)
    GROUP BY ALL
)
