-- uses: tfidf_weights
SELECT doc AS row_id, phrase, term_count, weight FROM tfidf_weights WHERE corpus = 'all'
