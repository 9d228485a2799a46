-- uses: long_table
SELECT * EXCLUDE (row_seq) REPLACE (nullif(nutrient_col, '') AS nutrient_col) FROM long_table
