-- uses: cleaned_records, notebook_signals, ranked_phrases
WITH signals AS (SELECT * FROM cleaned_records JOIN notebook_signals USING (row_id))
SELECT 'sentiment_count' AS section_name, overall_sentiment AS item, count(*)::DOUBLE AS figure FROM signals
       GROUP BY ALL
UNION ALL SELECT 'driver_count', demand_driver, count(*) FROM signals GROUP BY ALL
UNION ALL SELECT 'sentiment_demand', overall_sentiment, round_even(round(avg(demand) * 100, 9), 0) / 100
    FROM signals GROUP BY ALL
UNION ALL SELECT 'top_bigram', phrase, score FROM ranked_phrases WHERE corpus = 'notebook' AND phrase_rank <= 20
