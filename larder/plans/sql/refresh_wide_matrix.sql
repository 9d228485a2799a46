-- uses: merge_food_changes, renumbered_measurements
WITH food AS (FROM merge_food_changes), food_nutrient AS (FROM renumbered_measurements)
SELECT * FROM ({{wide_per_100g}})
