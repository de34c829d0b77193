-- uses: text_scores
SELECT row_id, scores[1] AS event_score, scores[2] AS market_news_score, scores[3] AS press_release_score,
       labels[1] AS event_sentiment, labels[2] AS market_news_sentiment, labels[3] AS press_release_sentiment,
       (scores[1] + scores[2] + scores[3]) / 3 AS avg_sentiment_score, vote AS final_sentiment
FROM text_scores
WHERE lexicon = 'full'
