-- uses: dated_measures, combined_texts
SELECT 'all' AS corpus, '' AS part, 2 AS ngram_size, 200 AS vocabulary_size, row_id AS doc, combined_text AS body
FROM dated_measures JOIN combined_texts USING (row_id)
UNION ALL
SELECT 'drug', drug, 2, 200, row_id, combined_text FROM dated_measures JOIN combined_texts USING (row_id)
       WHERE drug IS NOT NULL
UNION ALL
SELECT 'notebook', '', 2, 50, row_id, concat(event_text, ' ', market_news) FROM dated_measures
       JOIN demand_records USING (row_id)
UNION ALL
SELECT 'documents', lang, unnest([1, 2, 3]), 200, doc_id, text FROM documents WHERE lang IS NOT NULL
