WITH checked(link, key, found) AS (
    SELECT 'food_nutrient.fdc_id', fdc_id::VARCHAR, fdc_id IN (SELECT fdc_id FROM food) FROM food_nutrient
    UNION ALL
    SELECT 'branded_food.fdc_id', fdc_id, fdc_id IN (SELECT fdc_id FROM food) FROM branded_food
    UNION ALL
    SELECT 'food_nutrient.nutrient_id', nutrient_id, nutrient_id IN (SELECT id FROM nutrient) FROM food_nutrient
    UNION ALL
    SELECT 'food_nutrient.derivation_id', derivation_id, derivation_id IN (SELECT id FROM food_nutrient_derivation)
    FROM food_nutrient
    UNION ALL
    SELECT 'food_nutrient_derivation.source_id', source_id, source_id IN (SELECT id FROM food_nutrient_source)
    FROM food_nutrient_derivation
    UNION ALL
    SELECT 'food.food_category_id', nullif(food_category_id, ''), food_category_id IN (SELECT id FROM food_category)
    FROM food
    UNION ALL
    SELECT 'food.fdc_id', fdc_id, fdc_id IN (SELECT fdc_id FROM food_nutrient) FROM food
), links AS (
    SELECT unnest(['food_nutrient.fdc_id', 'branded_food.fdc_id', 'food_nutrient.nutrient_id',
                   'food_nutrient.derivation_id', 'food_nutrient_derivation.source_id', 'food.food_category_id',
                   'food.fdc_id']) AS name
)
SELECT name AS link, count(checked.link) AS n_rows, n_rows - count(key) AS n_null,
       count(key) FILTER (found) AS n_matched, count(key) FILTER (found IS NOT TRUE) AS n_orphans,
       count(DISTINCT key) FILTER (found IS NOT TRUE) AS n_orphan_keys
FROM links LEFT JOIN checked ON checked.link = name GROUP BY name
