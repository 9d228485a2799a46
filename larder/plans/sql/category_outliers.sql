-- uses: finite_cells
WITH quartiles AS (
    SELECT value_basis, nutrient_col, food_category, count(*) AS n_foods,
           list(value ORDER BY value)[ceil(n_foods / 4)::BIGINT] AS q1,
           list(value ORDER BY value)[ceil(3 * n_foods / 4)::BIGINT] AS q3
    FROM finite_cells GROUP BY value_basis, nutrient_col, food_category
)
SELECT fdc_id, value_basis, nutrient_col, food_category, value, q1, q3, n_foods,
       CASE WHEN value < q1 - 3 * (q3 - q1) THEN 'low' WHEN value > q3 + 3 * (q3 - q1) THEN 'high' END AS side
FROM finite_cells JOIN quartiles USING (value_basis, nutrient_col, food_category)
WHERE n_foods >= 8 AND q1 <> q3 AND side IS NOT NULL
