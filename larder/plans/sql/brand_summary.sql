-- uses: food_profiles, key_nutrient_matrix
SELECT lower(regexp_replace(brand_owner, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS owner_key,
       count(*) AS n_foods, count(*) FILTER (has_100ml) AS n_volume_foods,
       count(DISTINCT lower(regexp_replace(brand_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))) AS n_brands,
       count(DISTINCT p.food_category) AS n_categories, median(k.energy_kcal) AS median_energy_kcal,
       median(k.protein_g) AS median_protein_g, median(sodium_mg) AS median_sodium_mg
FROM food_profiles p LEFT JOIN key_nutrient_matrix k USING (fdc_id)
WHERE brand_owner IS NOT NULL GROUP BY ALL
