-- uses: cleaned_records, sentiment_scores, etl_sentiment_labels, demand_drivers, combined_texts
SELECT row_id, drug, demand_date, demand, event_score, market_news_score, press_release_score, avg_sentiment_score,
       s.event_sentiment, s.market_news_sentiment, s.press_release_sentiment, overall_sentiment, final_sentiment,
       d.* EXCLUDE (row_id), combined_text
FROM cleaned_records JOIN sentiment_scores s USING (row_id) JOIN etl_sentiment_labels USING (row_id)
JOIN demand_drivers d USING (row_id) JOIN combined_texts USING (row_id)
