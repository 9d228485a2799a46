-- uses: long_table, serving_sizes
SELECT data_type_norm, count(*) AS rows_total,
       count(*) FILTER (data_type_norm = 'Branded') AS branded_total,
       count(s.serving_size_g) FILTER (data_type_norm = 'Branded') AS branded_direct_grams,
       count(s.serving_size_ml) FILTER (data_type_norm = 'Branded') AS branded_direct_ml,
       count(amount_per_100g) AS per100g_nonnull, count(amount_per_100ml) AS per100ml_nonnull,
       count(*) FILTER (data_type_norm = 'Branded' AND unit_class = 'g') - branded_direct_grams
           AS branded_zero_or_bad_sv_g,
       branded_total - branded_direct_grams - branded_direct_ml - branded_zero_or_bad_sv_g
           AS branded_zero_or_bad_sv_ml
FROM long_table LEFT JOIN serving_sizes s USING (fdc_id)
GROUP BY data_type_norm
