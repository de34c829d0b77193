-- uses: cleaned_records, sentiment_scores
WITH readings AS (
    SELECT row_id, unnest(['event_score', 'market_news_score', 'press_release_score', 'avg_sentiment_score',
           'demand']) AS name,
           unnest([event_score, market_news_score, press_release_score, avg_sentiment_score, demand]) AS x
    FROM cleaned_records JOIN sentiment_scores USING (row_id)
)
SELECT a.name AS variable_a, b.name AS variable_b, count(a.x + b.x) AS pair_count,
       nullif(corr(a.x, b.x), 'NaN'::DOUBLE) AS correlation
FROM readings a JOIN readings b USING (row_id)
GROUP BY ALL
