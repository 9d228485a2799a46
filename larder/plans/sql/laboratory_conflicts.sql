-- uses: long_table
SELECT row_seq, fdc_id, nutrient_id, amount, min, max, median, loq,
       CASE WHEN min > max THEN 'min_above_max'
            WHEN amount NOT BETWEEN min AND max THEN 'amount_out_of_range'
            WHEN median NOT BETWEEN min AND max THEN 'median_out_of_range'
            WHEN amount > 0 AND amount < loq THEN 'below_quantification' END AS reason
FROM long_table WHERE reason IS NOT NULL
