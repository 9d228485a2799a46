-- uses: archive_records
SELECT seq AS record_seq, dump_name, integers['fdc_id'] AS fdc_id, integers['nutrient_id'] AS nutrient_id,
       numbers['amount'] AS amount, integers['derivation_id'] AS derivation_id, integers['source_id'] AS source_id,
       integers['data_points'] AS data_points, numbers['min'] AS min, numbers['max'] AS max,
       numbers['median'] AS median, numbers['loq'] AS loq, texts['footnote'] AS footnote,
       numbers['percent_daily_value'] AS percent_daily_value,
       TRY_CAST(integers['min_year_acquired'] AS INTEGER) AS min_year_acquired
FROM archive_records WHERE file_name = 'food_nutrient.csv' AND kind = 'record' AND fault IS NULL
