-- uses: wide_per_100g, food_profiles
SELECT fdc_id, p.description, p.data_type_norm, p.food_category,
       max(value) FILTER (isfinite(value) AND nutrient_col = 'Energy_kcal_canonical') AS energy_kcal,
       max(value) FILTER (isfinite(value) AND nutrient_col = 'Protein (G)') AS protein_g,
       max(value) FILTER (isfinite(value) AND nutrient_col = 'Total lipid (fat) (G)') AS fat_g,
       max(value) FILTER (isfinite(value) AND nutrient_col = 'Carbohydrate, by difference (G)') AS carbohydrate_g,
       max(value) FILTER (isfinite(value) AND nutrient_col = 'Sodium, Na (MG)') AS sodium_mg
FROM wide_per_100g JOIN food_profiles p USING (fdc_id)
GROUP BY ALL
