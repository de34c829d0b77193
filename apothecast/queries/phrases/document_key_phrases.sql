-- uses: ranked_phrases
SELECT part AS lang, ngram_size, phrase, phrase_rank, score FROM ranked_phrases WHERE corpus = 'documents'
       AND phrase_rank <= 20
