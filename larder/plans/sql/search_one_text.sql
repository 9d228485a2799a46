-- uses: search_scores, food_profiles, key_nutrient_matrix
SELECT fdc_id, p.description, rank, concat_ws(' • ', brand_owner, brand_name, p.food_category) AS caption,
       k.energy_kcal, k.protein_g, fat_g, carbohydrate_g, sodium_mg,
       printf('%.2f g', k.protein_g) AS protein_text, printf('%.0f kcal', k.energy_kcal) AS energy_text
FROM search_scores JOIN food_profiles p USING (fdc_id) LEFT JOIN key_nutrient_matrix k USING (fdc_id)
WHERE query_text = 'chicken soup'
ORDER BY rank, fdc_id LIMIT 30
