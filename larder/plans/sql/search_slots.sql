-- One row per slot of searches(query_text).
WITH texts AS (SELECT DISTINCT query_text AS id, '' AS field, query_text AS text FROM searches)
SELECT id AS query_text, pos AS slot, count(*) OVER (PARTITION BY id) AS n_slots, token, term AS stem
FROM ({{analyzed_texts}})
