-- uses: demand_etl, notebook_signals
SELECT f.* REPLACE (
           r.region AS region, r.season AS season, r.drug_type AS drug_type, r.category AS category,
           s.event_sentiment AS event_sentiment, s.market_news_sentiment AS market_news_sentiment,
           s.press_release_sentiment AS press_release_sentiment, s.overall_sentiment AS overall_sentiment
       ),
       event_score, market_news_score, press_release_score
FROM demand_etl f JOIN demand_records r USING (row_id) JOIN notebook_signals s USING (row_id)
