-- uses: long_table
SELECT row_seq, fdc_id, description, data_type_norm, food_category, brand_owner, brand_name, subbrand_name,
       gtin_upc, market_country, ingredients, nutrient_name, nutrient_unit, amount_per_100g, amount_per_100ml,
       amount_value_custom, value_basis, value_basis_unit, standardized_ref_value, standardized_ref_unit,
       serving_size, serving_size_unit, serving_size_g, serving_size_ml, serving_label
FROM long_table WHERE fdc_id IN (SELECT selected_fdc_id FROM search_request)
