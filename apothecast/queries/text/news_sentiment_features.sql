-- uses: dated_measures, scored_news
SELECT row_id, r.drug, count(news_id) AS news_count, count(*) FILTER (sentiment = 'Negative') AS negative_count,
       avg(score) AS avg_news_score
FROM dated_measures r LEFT JOIN (SELECT *, unnest(list_distinct(drugs)) AS drug FROM scored_news) n
    ON n.drug = r.drug AND demand_date::DATE - published_at::DATE BETWEEN 1 AND 7 AND received_at < demand_date::DATE
GROUP BY ALL
