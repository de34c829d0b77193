-- uses: text_enrichment
SELECT label_kind, label, count(*) AS row_count,
       (row_number() OVER (PARTITION BY label_kind ORDER BY count(*) DESC, label))::INT AS count_rank,
       round_even(round(avg(demand) * 100, 9), 0) / 100 AS avg_demand
FROM (
    SELECT unnest(['overall_sentiment', 'final_sentiment', 'demand_driver']) AS label_kind,
           unnest([overall_sentiment, final_sentiment, demand_driver]) AS label, demand
    FROM text_enrichment
)
GROUP BY label_kind, label
