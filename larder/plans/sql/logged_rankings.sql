-- The whole ranking of every logged text.
-- uses: profile_terms, food_profiles
WITH terms AS (FROM profile_terms), corpus AS (FROM food_profiles), searches AS (FROM search_request)
SELECT query_text, id AS fdc_id, rank, row_number() OVER (PARTITION BY query_text ORDER BY rank, id) AS position
FROM ({{bm25_scores}})
