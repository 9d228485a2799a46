-- uses: long_table
SELECT CASE grouping(source_id, derivation_id) WHEN 0 THEN 'derivation' WHEN 1 THEN 'source' ELSE 'total' END
           AS rollup_level,
       source_id, derivation_id, source_desc, derivation_code, count(*) AS n_rows, count(DISTINCT fdc_id) AS n_foods,
       count(*) FILTER (value_basis <> 'per_serving') AS n_standardized
FROM long_table
GROUP BY GROUPING SETS ((source_id, source_desc, derivation_id, derivation_code), (source_id, source_desc), ())
