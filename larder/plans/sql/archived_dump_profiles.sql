-- uses: archived_long_table
WITH chosen AS (
    SELECT dump_name, min(nutrient_col) FILTER (nutrient_col ILIKE 'protein (g%') AS protein_col,
           coalesce(
               min(nutrient_col) FILTER (nutrient_col ILIKE 'energy (kcal)%'),
               min(nutrient_col) FILTER (nutrient_col ILIKE '%atwater specific%' AND nutrient_col ILIKE '%(kcal)%'),
               min(nutrient_col) FILTER (nutrient_col ILIKE '%atwater general%' AND nutrient_col ILIKE '%(kcal)%')
           ) AS energy_label
    FROM archived_long_table WHERE fdc_id IS NOT NULL AND amount_per_100g IS NOT NULL GROUP BY dump_name
), firsts AS (
    SELECT dump_name, fdc_id,
        arg_min(description, row_seq) FILTER (regexp_matches(description, '[^\t-\r\x85\pZ]')) AS description,
        arg_min(data_type_norm, row_seq) FILTER (regexp_matches(data_type_norm, '[^\t-\r\x85\pZ]')) AS data_type_norm,
        arg_min(food_category, row_seq) FILTER (regexp_matches(food_category, '[^\t-\r\x85\pZ]')) AS food_category,
        arg_min(brand_owner, row_seq) FILTER (regexp_matches(brand_owner, '[^\t-\r\x85\pZ]')) AS brand_owner,
        arg_min(brand_name, row_seq) FILTER (regexp_matches(brand_name, '[^\t-\r\x85\pZ]')) AS brand_name,
        arg_min(subbrand_name, row_seq) FILTER (regexp_matches(subbrand_name, '[^\t-\r\x85\pZ]')) AS subbrand_name,
        arg_min(gtin_upc, row_seq) FILTER (regexp_matches(gtin_upc, '[^\t-\r\x85\pZ]')) AS gtin_upc,
        arg_min(market_country, row_seq) FILTER (regexp_matches(market_country, '[^\t-\r\x85\pZ]')) AS market_country,
        arg_min(ingredients, row_seq) FILTER (regexp_matches(ingredients, '[^\t-\r\x85\pZ]')) AS ingredients,
        bool_or(amount_per_100ml IS NOT NULL) AS has_100ml,
        arg_min(amount_per_100g, row_seq) FILTER (nutrient_col = protein_col) AS protein_g,
        arg_min(amount_per_100g, row_seq) FILTER (nutrient_col = energy_label) AS energy_kcal
    FROM archived_long_table LEFT JOIN chosen USING (dump_name) WHERE fdc_id IS NOT NULL GROUP BY dump_name, fdc_id
)
SELECT firsts.*,
       coalesce(array_to_string(list_transform(
           [description, brand_owner, brand_name, food_category],
           lambda part: lower(regexp_replace(part, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))),
           ' | '), '') AS search_text,
       protein_col, energy_label
FROM firsts LEFT JOIN chosen USING (dump_name)
