-- uses: text_scores
SELECT row_id, labels[1] AS event_driver, labels[2] AS market_news_driver, labels[3] AS press_release_driver,
       vote AS demand_driver
FROM text_scores
WHERE lexicon = 'demand'
