-- uses: text_scores
SELECT row_id, labels[1] AS event_sentiment, labels[2] AS market_news_sentiment, labels[3] AS press_release_sentiment,
       vote AS overall_sentiment
FROM text_scores
WHERE lexicon = 'loading'
