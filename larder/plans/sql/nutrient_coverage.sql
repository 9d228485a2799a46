-- uses: wide_per_100g
WITH cells AS (SELECT * FROM wide_per_100g WHERE nutrient_col <> 'Energy_kcal_canonical')
SELECT data_type_norm, nutrient_col, n_foods, count(value) AS n_filled, count(*) FILTER (value = 0) AS n_zero,
       n_filled / n_foods AS fill_rate
FROM (SELECT data_type_norm, count(DISTINCT fdc_id) AS n_foods,
             unnest((SELECT list(DISTINCT nutrient_col) FROM cells)) AS nutrient_col
      FROM cells GROUP BY data_type_norm)
LEFT JOIN cells USING (data_type_norm, nutrient_col)
GROUP BY data_type_norm, nutrient_col, n_foods
