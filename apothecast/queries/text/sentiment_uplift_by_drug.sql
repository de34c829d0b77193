-- uses: cleaned_records, sentiment_scores
SELECT *, avg_demand / nullif(other_avg_demand, 0) AS demand_ratio
FROM (
    SELECT drug, label AS final_sentiment, count(*) FILTER (own = label) AS row_count,
           avg(demand) FILTER (own = label) AS avg_demand, avg(demand) FILTER (own <> label) AS other_avg_demand
    FROM (
        SELECT drug, demand, final_sentiment AS own, unnest(['Negative', 'Neutral', 'Positive']) AS label
        FROM cleaned_records JOIN sentiment_scores USING (row_id)
        WHERE drug IS NOT NULL AND demand IS NOT NULL
    )
    GROUP BY ALL
)
WHERE row_count > 0
