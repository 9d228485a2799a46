-- uses: first_measurements, food_profiles
SELECT fdc_id, value_basis, nutrient_col, row_seq, value, description, data_type_norm, food_category
FROM first_measurements JOIN food_profiles USING (fdc_id)
WHERE isfinite(value)
