-- uses: logged_rankings, food_profiles
SELECT query_text, page_no, position, fdc_id, description, brand_owner, brand_name, food_category, rank
FROM (SELECT DISTINCT query_text, IF(page_no >= 1, page_no, 1) AS page_no FROM search_request)
JOIN logged_rankings USING (query_text) JOIN food_profiles USING (fdc_id)
WHERE ceil(position / 30) = page_no
