-- uses: archived_long_table
SELECT * EXCLUDE (row_seq) FROM archived_long_table
