-- uses: merge_food_changes, renumbered_measurements, food_profiles
WITH food AS (FROM merge_food_changes), food_nutrient AS (FROM renumbered_measurements),
     rebuilt AS MATERIALIZED ({{food_profiles}})
SELECT IF(fdc_id IN (SELECT fdc_id FROM food_profiles), 'changed', 'added') AS change_kind, *
FROM (FROM rebuilt EXCEPT FROM food_profiles)
UNION ALL
SELECT 'removed', * FROM food_profiles ANTI JOIN rebuilt USING (fdc_id)
