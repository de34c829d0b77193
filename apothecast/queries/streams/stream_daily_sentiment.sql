-- uses: scored_news
SELECT drug, published_at::DATE AS news_day, count(*) AS news_count,
       count(*) FILTER (sentiment = 'Positive') AS positive_count,
       count(*) FILTER (sentiment = 'Negative') AS negative_count,
       count(*) FILTER (demand_driver = 'Boost') AS boost_count,
       count(*) FILTER (demand_driver = 'Reduce') AS reduce_count,
       avg(score) AS avg_score
FROM (SELECT *, unnest(list_distinct(drugs)) AS drug FROM scored_news WHERE published_at IS NOT NULL)
GROUP BY ALL
