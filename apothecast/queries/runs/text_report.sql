-- uses: demand_by_label, driver_pivot, sentiment_demand_correlation, top_bigrams, top_bigrams_by_drug
SELECT 'sentiment_count' AS section_name, label AS item, '' AS detail, row_count::DOUBLE AS figure
FROM demand_by_label WHERE label_kind = 'final_sentiment'
UNION ALL SELECT 'driver_count', label, '', row_count FROM demand_by_label WHERE label_kind = 'demand_driver'
UNION ALL SELECT 'sentiment_demand', label, '', avg_demand FROM demand_by_label WHERE label_kind = 'final_sentiment'
UNION ALL SELECT 'driver_demand', label, '', avg_demand FROM demand_by_label WHERE label_kind = 'demand_driver'
UNION ALL SELECT 'driver_pivot', drug, unnest(['Boost', 'Neutral', 'Reduce']),
    unnest([boost_demand, neutral_demand, reduce_demand])
FROM driver_pivot
UNION ALL SELECT 'correlation', variable_a, variable_b, correlation FROM sentiment_demand_correlation
UNION ALL SELECT 'top_bigram', phrase, '', score FROM top_bigrams
UNION ALL SELECT 'drug_bigram', drug, phrase, score FROM top_bigrams_by_drug
