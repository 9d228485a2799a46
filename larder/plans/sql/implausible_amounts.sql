-- uses: long_table
SELECT row_seq, fdc_id, nutrient_col, value_basis, amount_value_custom,
       CASE WHEN amount_value_custom < 0 THEN 'negative'
            WHEN amount_per_100g > CASE upper(nutrient_unit) WHEN 'G' THEN 100 WHEN 'MG' THEN 1e5 WHEN 'UG' THEN 1e8
                                        WHEN 'KCAL' THEN 900 WHEN 'KJ' THEN 3766 END THEN 'too_high' END AS reason
FROM long_table WHERE reason IS NOT NULL
