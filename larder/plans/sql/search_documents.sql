WITH texts AS (SELECT doc_id AS id, 'text' AS field, text FROM documents),
     terms AS MATERIALIZED ({{analyzed_texts}}), corpus AS (FROM documents),
     searches AS (SELECT unnest(['that thin', 'lying', 'RACIÓN', 'einer der', 'entre elle', 'the']) AS query_text)
SELECT query_text, row_number() OVER (PARTITION BY query_text ORDER BY rank, id) AS position,
       id AS doc_id, doc_length, rank
FROM ({{bm25_scores}})
QUALIFY position <= 50
