-- uses: search_pages, key_nutrient_matrix
SELECT query_text, page_no, position, fdc_id, p.description,
       concat_ws(' • ', brand_owner, brand_name, p.food_category) AS caption,
       energy_kcal, protein_g, fat_g, carbohydrate_g, sodium_mg,
       printf('%.2f g', protein_g) AS protein_text, printf('%.0f kcal', energy_kcal) AS energy_text
FROM search_pages p LEFT JOIN key_nutrient_matrix USING (fdc_id)
