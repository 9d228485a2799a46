-- uses: profile_terms
WITH terms AS (FROM profile_terms), searches AS (FROM search_request)
SELECT * RENAME (id AS fdc_id) FROM ({{slot_hits}})
