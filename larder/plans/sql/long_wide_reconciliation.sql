-- uses: long_table, first_measurements
WITH classed AS (
    SELECT nutrient_col,
           CASE WHEN fdc_id IS NULL THEN 'no_food' WHEN amount IS NULL THEN 'no_amount'
                WHEN value_basis = 'per_serving' OR row_seq IN (SELECT row_seq FROM first_measurements)
                    THEN value_basis
                ELSE 'shadowed' END AS fate
    FROM long_table
)
SELECT nutrient_col, count(*) AS n_rows, count(*) FILTER (fate = 'no_food') AS n_no_food,
       count(*) FILTER (fate = 'no_amount') AS n_no_amount, count(*) FILTER (fate = 'per_serving') AS n_per_serving,
       count(*) FILTER (fate = 'shadowed') AS n_shadowed, count(*) FILTER (fate = 'per_100g') AS n_cells_g,
       count(*) FILTER (fate = 'per_100ml') AS n_cells_ml
FROM classed GROUP BY ALL
