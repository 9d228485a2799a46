-- uses: logged_rankings
WITH searches AS (
    SELECT query_text, count(DISTINCT request_id) AS n_requests
    FROM search_request WHERE query_text IS NOT NULL GROUP BY ALL
)
SELECT query_text, n_requests, coalesce(n_slots, 0)::INTEGER AS n_slots, coalesce(n, 0) AS n_matches,
       ceil(n_matches / 30)::BIGINT AS n_pages
FROM searches
LEFT JOIN (SELECT DISTINCT query_text, n_slots FROM ({{search_slots}})) USING (query_text)
LEFT JOIN (SELECT query_text, count(*) AS n FROM logged_rankings GROUP BY ALL) USING (query_text)
