-- uses: key_nutrient_matrix
SELECT fdc_id, description, data_type_norm, energy_kcal,
       4 * protein_g + 9 * fat_g + 4 * carbohydrate_g AS computed_kcal, energy_kcal / computed_kcal AS ratio,
       CASE WHEN ratio < 0.8e0 THEN 'understated' WHEN ratio > 1.2e0 THEN 'overstated' END AS verdict
FROM key_nutrient_matrix WHERE computed_kcal > 0 AND verdict IS NOT NULL
