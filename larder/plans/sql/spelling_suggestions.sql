-- DuckDB counts edits in bytes, so each pair of words is first respelled with one byte per character.
-- uses: stem_vocabulary
WITH searches AS (FROM search_request), searched AS (
    SELECT token, stem, count(DISTINCT request_id) AS n_requests
    FROM ({{search_slots}}) JOIN search_request USING (query_text) WHERE length(token) >= 4 GROUP BY ALL
), hopeless AS MATERIALIZED (
    SELECT token, n_requests FROM searched ANTI JOIN stem_vocabulary v ON starts_with(v.term, stem)
), pairs AS (
    SELECT h.token, v.token AS suggestion, v.n_foods,
           regexp_extract_all(h.token, '.') AS a, regexp_extract_all(v.token, '.') AS b
    FROM hopeless h JOIN stem_vocabulary v ON abs(length(h.token) - length(v.token)) <= 2
), nearest AS (
    SELECT token, suggestion,
           levenshtein(array_to_string([chr(list_position(list_sort(list_distinct(a || b)), c)) FOR c IN a], ''),
                       array_to_string([chr(list_position(list_sort(list_distinct(a || b)), c)) FOR c IN b], '')
           )::INTEGER AS distance
    FROM pairs WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY token ORDER BY distance, n_foods DESC, suggestion) = 1
)
SELECT * FROM hopeless LEFT JOIN nearest USING (token)
