-- uses: profile_terms, food_profiles
WITH terms AS (FROM profile_terms), corpus AS (FROM food_profiles),
     searches AS (SELECT unnest(['chicken soup', 'whey isolate', 'tomato', 'straw']) AS query_text)
SELECT query_text, id AS fdc_id, rank FROM ({{bm25_scores}})
