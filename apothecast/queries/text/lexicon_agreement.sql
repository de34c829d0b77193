-- uses: etl_sentiment_labels, sentiment_scores, notebook_signals
SELECT e.overall_sentiment AS etl_label, final_sentiment AS nlp_label, n.overall_sentiment AS notebook_label,
       count(*) AS row_count, count(*) / (SELECT count(*) FROM demand_records) AS row_share
FROM etl_sentiment_labels e JOIN sentiment_scores USING (row_id) JOIN notebook_signals n USING (row_id)
GROUP BY 1, 2, 3
