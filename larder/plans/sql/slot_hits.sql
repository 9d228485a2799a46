-- Every occurrence in terms(id, field, pos, term) that fills a slot of searches(query_text).
WITH slots AS MATERIALIZED ({{search_slots}}), expanded AS MATERIALIZED (
    SELECT query_text, slot, n_slots, term
    FROM slots JOIN (SELECT DISTINCT term FROM terms) ON term[1] = stem[1]
    WHERE term = stem OR (slot = n_slots - 1 AND starts_with(term, stem))
)
SELECT query_text, slot, n_slots, id, field, pos FROM expanded JOIN terms USING (term)
