-- uses: key_nutrient_matrix, serving_sizes
SELECT fdc_id, description, serving_size_g, protein_g + fat_g + carbohydrate_g AS scaled_total_g,
       scaled_total_g * serving_size_g / 100 AS reported_total_g
FROM key_nutrient_matrix JOIN serving_sizes USING (fdc_id)
WHERE data_type_norm = 'Branded' AND scaled_total_g > 105 AND reported_total_g <= 100
