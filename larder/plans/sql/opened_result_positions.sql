-- uses: logged_rankings
SELECT r.*, (SELECT count(*) FROM logged_rankings m WHERE m.query_text = r.query_text) AS n_matches,
       position, coalesce(1 / position, 0) AS reciprocal_rank
FROM (SELECT DISTINCT request_id, query_text, selected_fdc_id FROM search_request
      WHERE query_text IS NOT NULL AND selected_fdc_id IS NOT NULL) r
LEFT JOIN logged_rankings k ON k.query_text = r.query_text AND k.fdc_id = r.selected_fdc_id
