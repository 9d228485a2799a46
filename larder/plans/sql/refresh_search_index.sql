-- uses: merge_food_changes
WITH food AS (FROM merge_food_changes)
SELECT * FROM ({{build_search_index}})
