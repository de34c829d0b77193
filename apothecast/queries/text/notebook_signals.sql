-- uses: text_scores
SELECT row_id, s.scores[1] AS event_score, s.scores[2] AS market_news_score, s.scores[3] AS press_release_score,
       s.labels[1] AS event_sentiment, s.labels[2] AS market_news_sentiment, s.labels[3] AS press_release_sentiment,
       s.vote AS overall_sentiment, d.labels[1] AS demand_driver
FROM text_scores s JOIN text_scores d USING (row_id)
WHERE s.lexicon = 'notebook' AND d.lexicon = 'notebook_demand'
