-- uses: food_dimension, serving_sizes, standardize_amounts, label_measurements
SELECT m.row_seq, m.fdc_id, f.description, f.data_type, a.data_type_norm, f.food_category,
       f.brand_owner, f.brand_name, f.subbrand_name, f.gtin_upc, f.market_country, f.ingredients,
       CASE WHEN isfinite(b.serving_size) THEN b.serving_size END AS serving_size,
       nullif(b.serving_size_unit, '') AS serving_size_unit, s.serving_size_g, s.serving_size_ml,
       nullif(b.household_serving_fulltext, '') AS household_serving_fulltext, a.serving_label,
       m.nutrient_id, l.nutrient_number, l.nutrient_name, l.nutrient_unit, l.nutrient_rank,
       a.amount, a.amount_per_100g, a.amount_per_100ml, a.amount_value_custom, a.value_basis,
       a.value_basis_unit, a.standardized_ref_value, a.standardized_ref_unit, m.data_points,
       CASE WHEN isfinite(m.min) THEN m.min END AS min,
       CASE WHEN isfinite(m.max) THEN m.max END AS max,
       CASE WHEN isfinite(m.median) THEN m.median END AS median,
       CASE WHEN isfinite(m.loq) THEN m.loq END AS loq,
       nullif(m.footnote, '') AS footnote,
       CASE WHEN isfinite(m.percent_daily_value) THEN m.percent_daily_value END AS percent_daily_value,
       m.derivation_id, l.derivation_code, l.derivation_desc, l.source_id, l.source_code, l.source_desc,
       m.min_year_acquired, l.nutrient_col
FROM food_nutrient m
JOIN standardize_amounts a ON a.row_seq = m.row_seq
JOIN label_measurements l ON l.row_seq = m.row_seq
LEFT JOIN food_dimension f ON f.fdc_id = m.fdc_id
LEFT JOIN branded_food b ON b.fdc_id = f.fdc_id
LEFT JOIN serving_sizes s ON s.fdc_id = f.fdc_id
