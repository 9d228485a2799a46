-- uses: first_measurements, food_dimension
WITH cells AS (
    SELECT fdc_id, nutrient_col, dense_rank() OVER (ORDER BY nutrient_col) AS column_no, value
    FROM first_measurements WHERE value_basis = 'per_100g'
), energy AS (
    SELECT nutrient_col,
           CASE WHEN nutrient_col ILIKE 'energy (kcal)%' THEN 1
                WHEN nutrient_col ILIKE '%atwater specific%' THEN 2
                WHEN nutrient_col ILIKE '%atwater general%' THEN 3 END AS preference
    FROM cells WHERE preference IS NOT NULL AND nutrient_col ILIKE '%(kcal)%'
    ORDER BY preference, nutrient_col LIMIT 1
), with_energy AS (
    SELECT * FROM cells
    UNION ALL
    SELECT fdc_id, 'Energy_kcal_canonical', (SELECT max(column_no) + 1 FROM cells), value
    FROM cells JOIN energy USING (nutrient_col)
)
SELECT fdc_id, description, coalesce(data_type_norm, 'Unknown') AS data_type_norm, nutrient_col,
       column_no::INTEGER AS column_no, value
FROM with_energy LEFT JOIN food_dimension USING (fdc_id)
