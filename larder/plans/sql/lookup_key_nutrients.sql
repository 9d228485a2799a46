-- uses: key_nutrient_matrix, food_profiles
SELECT fdc_id, k.energy_kcal, k.protein_g, fat_g, carbohydrate_g, sodium_mg,
       p.description, brand_owner, brand_name, p.food_category
FROM key_nutrient_matrix k JOIN food_profiles p USING (fdc_id)
WHERE fdc_id IN (SELECT selected_fdc_id FROM search_request)
