-- The rank of every match of searches(query_text) among the rows of corpus, whose tokens are in terms.
WITH lengths AS (SELECT id, count(*) AS doc_length FROM terms GROUP BY id), frequencies AS (
    SELECT query_text, slot, n_slots, id, count(*) AS tf, count(*) OVER (PARTITION BY query_text, slot) AS n
    FROM ({{slot_hits}}) GROUP BY query_text, slot, n_slots, id
), parts AS (
    SELECT *, (SELECT count(*) FROM terms) / (SELECT count(*) FROM corpus) AS mean_length,
           ln(((SELECT count(*) FROM corpus) - n + 0.5e0) / (n + 0.5e0)) AS idf
    FROM frequencies JOIN lengths USING (id)
    QUALIFY count(*) OVER (PARTITION BY query_text, id) = n_slots
)
SELECT query_text, id, doc_length,
       -list_reduce(
           list(IF(idf > 0, idf, 1e-6) * tf * 2.2e0 / (tf + 1.2e0 * (0.25e0 + 0.75e0 * doc_length / mean_length))
                ORDER BY slot),
           lambda total, part: total + part) AS rank
FROM parts GROUP BY query_text, id, doc_length
