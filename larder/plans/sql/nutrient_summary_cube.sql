-- uses: finite_cells
SELECT nutrient_col,
       ['type_category', 'type', 'category', 'all'][grouping(data_type_norm, food_category) + 1] AS group_level,
       data_type_norm, food_category, count(*) AS n_foods, min(value) AS min_value, median(value) AS median_value,
       avg(value) AS mean_value, max(value) AS max_value
FROM finite_cells WHERE value_basis = 'per_100g'
GROUP BY nutrient_col, CUBE (data_type_norm, food_category)
