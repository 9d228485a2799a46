-- uses: long_table
SELECT fdc_id, value_basis, nutrient_col, min(row_seq) AS row_seq,
       arg_min(amount_value_custom, long_table.row_seq) AS value, count(*) AS n_candidates
FROM long_table
WHERE fdc_id IS NOT NULL AND value_basis <> 'per_serving'
GROUP BY fdc_id, value_basis, nutrient_col
