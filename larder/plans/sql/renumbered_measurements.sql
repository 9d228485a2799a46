-- The merged measurements, with new ones placed after all others.
-- uses: merge_measurement_changes
SELECT row_number() OVER (ORDER BY row_seq NULLS LAST, nutrient_id) AS row_seq, fdc_id, nutrient_id, amount
FROM merge_measurement_changes
UNION ALL BY NAME
SELECT * FROM food_nutrient WHERE false
