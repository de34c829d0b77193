-- uses: corpora
WITH tokens AS (
    SELECT * EXCLUDE (words), unnest(words) AS token, generate_subscripts(words, 1) AS place
    FROM (
        SELECT * EXCLUDE (body), count(*) OVER (PARTITION BY corpus, part, ngram_size) AS corpus_size,
               regexp_extract_all(lower(body), '[a-z]{3,}') AS words
        FROM corpora
    )
),
grams AS (
    SELECT *, CASE ngram_size
                  WHEN 1 THEN token
                  WHEN 2 THEN token || ' ' || lead(token) OVER reading
                  ELSE token || ' ' || lead(token) OVER reading || ' ' || lead(token, 2) OVER reading
              END AS phrase
    FROM tokens ANTI JOIN stop_words ON token = word
    WINDOW reading AS (PARTITION BY corpus, part, ngram_size, doc ORDER BY place)
),
counted AS (
    SELECT *, sum(term_count) OVER term AS occurrences,
           term_count * (1 + ln((1 + corpus_size) / (1 + count(*) OVER term))) AS raw
    FROM (
        SELECT corpus, part, ngram_size, vocabulary_size, corpus_size, doc, phrase, count(*) AS term_count
        FROM grams WHERE phrase IS NOT NULL GROUP BY ALL
    )
    WINDOW term AS (PARTITION BY corpus, part, ngram_size, phrase)
)
SELECT *, raw / sqrt(sum(raw * raw) OVER (PARTITION BY corpus, part, ngram_size, doc)) AS weight
FROM (
    SELECT * FROM counted
    QUALIFY dense_rank() OVER (PARTITION BY corpus, part, ngram_size ORDER BY occurrences DESC,
        phrase) <= vocabulary_size
)
