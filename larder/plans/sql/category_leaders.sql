-- uses: finite_cells
SELECT food_category, nutrient_col,
       (row_number() OVER (PARTITION BY food_category, nutrient_col ORDER BY value DESC, fdc_id))::INTEGER AS position,
       fdc_id, description, value
FROM finite_cells WHERE value_basis = 'per_100g' AND food_category IS NOT NULL
QUALIFY position <= 3
