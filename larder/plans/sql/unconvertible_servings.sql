-- uses: food_dimension, serving_sizes
WITH stuck AS (
    SELECT f.fdc_id,
           coalesce(lower(regexp_replace(serving_size_unit, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), '')
               AS unit_text,
           CASE WHEN b.fdc_id IS NULL THEN 'no_label_row' WHEN unit_text = '' THEN 'missing_unit'
                WHEN unit_class = 'other' THEN 'unknown_unit' ELSE 'bad_size' END AS reason
    FROM food_dimension f
    LEFT JOIN branded_food b ON b.fdc_id = f.fdc_id LEFT JOIN serving_sizes s ON s.fdc_id = f.fdc_id
    WHERE data_type_norm = 'Branded' AND serving_size_g IS NULL AND serving_size_ml IS NULL
)
SELECT reason, unit_text, count(DISTINCT fdc_id) AS n_foods, count(row_seq) AS n_measurements
FROM stuck LEFT JOIN food_nutrient USING (fdc_id) GROUP BY ALL
