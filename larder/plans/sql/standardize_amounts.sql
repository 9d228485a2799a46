-- uses: food_dimension, serving_sizes
WITH joined AS (
    SELECT m.row_seq, m.fdc_id, m.nutrient_id, coalesce(f.data_type_norm, 'Unknown') AS data_type_norm,
           CASE WHEN isfinite(m.amount) THEN m.amount END AS amount,
           s.serving_size_g, s.serving_size_ml, s.serving_text
    FROM food_nutrient m
    LEFT JOIN food_dimension f ON f.fdc_id = m.fdc_id
    LEFT JOIN serving_sizes s ON s.fdc_id = f.fdc_id
)
SELECT row_seq, fdc_id, nutrient_id, data_type_norm, amount,
       CASE WHEN data_type_norm = 'Branded' THEN amount * 100 / serving_size_g ELSE amount END AS amount_per_100g,
       CASE WHEN data_type_norm = 'Branded' THEN amount * 100 / serving_size_ml END AS amount_per_100ml,
       coalesce(amount_per_100g, amount_per_100ml, amount) AS amount_value_custom,
       CASE WHEN amount_per_100g IS NOT NULL THEN 'per_100g'
            WHEN amount_per_100ml IS NOT NULL THEN 'per_100ml' ELSE 'per_serving' END AS value_basis,
       CASE value_basis WHEN 'per_100g' THEN 'g' WHEN 'per_100ml' THEN 'ml' ELSE 'serving' END AS value_basis_unit,
       CASE value_basis WHEN 'per_serving' THEN 1e0 ELSE 100e0 END AS standardized_ref_value,
       value_basis_unit AS standardized_ref_unit,
       CASE value_basis WHEN 'per_serving' THEN serving_text END AS serving_label
FROM joined
