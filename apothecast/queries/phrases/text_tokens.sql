-- uses: combined_texts
SELECT row_id, regexp_extract_all(lower(combined_text), '[a-z]{3,}') AS tokens, len(tokens)::INT AS token_count
FROM combined_texts
