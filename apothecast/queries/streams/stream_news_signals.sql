-- uses: scored_news
SELECT news_id, published_at, channel, score, sentiment, demand_driver FROM scored_news
