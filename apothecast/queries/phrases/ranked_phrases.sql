-- uses: tfidf_weights
SELECT * EXCLUDE (mean),
       (row_number() OVER (PARTITION BY corpus, part, ngram_size ORDER BY round(mean, 12) DESC,
           phrase))::INT AS phrase_rank,
       round_even(round(mean * 10000, 9), 0) / 10000 AS score
FROM (SELECT corpus, part, ngram_size, phrase, sum(weight) / any_value(corpus_size) AS mean FROM tfidf_weights
    GROUP BY ALL)
