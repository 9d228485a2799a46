-- uses: archive_records
SELECT seq AS record_seq, dump_name, integers['fdc_id'] AS fdc_id, texts['brand_owner'] AS brand_owner,
       texts['brand_name'] AS brand_name, texts['subbrand_name'] AS subbrand_name, texts['gtin_upc'] AS gtin_upc,
       texts['market_country'] AS market_country, texts['ingredients'] AS ingredients,
       numbers['serving_size'] AS serving_size, texts['serving_size_unit'] AS serving_size_unit,
       texts['household_serving_fulltext'] AS household_serving_fulltext
FROM archive_records WHERE file_name = 'branded_food.csv' AND kind = 'record' AND fault IS NULL
