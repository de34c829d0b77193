-- uses: ranked_phrases
SELECT part AS drug, phrase, phrase_rank, score FROM ranked_phrases WHERE corpus = 'drug' AND phrase_rank <= 5
