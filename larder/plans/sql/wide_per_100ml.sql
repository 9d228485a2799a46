-- uses: first_measurements, food_dimension
SELECT fdc_id, description, data_type_norm, nutrient_col,
       (dense_rank() OVER (ORDER BY nutrient_col))::INTEGER AS column_no, value
FROM first_measurements JOIN food_dimension USING (fdc_id)
WHERE value_basis = 'per_100ml'
