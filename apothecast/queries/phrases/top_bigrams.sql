-- uses: ranked_phrases
SELECT phrase, phrase_rank, score FROM ranked_phrases WHERE corpus = 'all' AND phrase_rank <= 15
