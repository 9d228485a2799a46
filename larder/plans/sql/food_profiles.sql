-- uses: long_table, wide_per_100g
WITH firsts AS (
    SELECT fdc_id,
        arg_min(description, row_seq) FILTER (regexp_matches(description, '[^\t-\r\x85\pZ]')) AS description,
        arg_min(data_type_norm, row_seq) FILTER (regexp_matches(data_type_norm, '[^\t-\r\x85\pZ]')) AS data_type_norm,
        arg_min(food_category, row_seq) FILTER (regexp_matches(food_category, '[^\t-\r\x85\pZ]')) AS food_category,
        arg_min(brand_owner, row_seq) FILTER (regexp_matches(brand_owner, '[^\t-\r\x85\pZ]')) AS brand_owner,
        arg_min(brand_name, row_seq) FILTER (regexp_matches(brand_name, '[^\t-\r\x85\pZ]')) AS brand_name,
        arg_min(subbrand_name, row_seq) FILTER (regexp_matches(subbrand_name, '[^\t-\r\x85\pZ]')) AS subbrand_name,
        arg_min(gtin_upc, row_seq) FILTER (regexp_matches(gtin_upc, '[^\t-\r\x85\pZ]')) AS gtin_upc,
        arg_min(market_country, row_seq) FILTER (regexp_matches(market_country, '[^\t-\r\x85\pZ]')) AS market_country,
        arg_min(ingredients, row_seq) FILTER (regexp_matches(ingredients, '[^\t-\r\x85\pZ]')) AS ingredients,
        bool_or(amount_per_100ml IS NOT NULL) AS has_100ml
    FROM long_table WHERE fdc_id IS NOT NULL GROUP BY fdc_id
)
SELECT firsts.*, protein.value AS protein_g, energy.value AS energy_kcal,
       coalesce(array_to_string(list_transform(
           [firsts.description, brand_owner, brand_name, food_category],
           lambda part: lower(regexp_replace(part, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))),
           ' | '), '') AS search_text
FROM firsts
LEFT JOIN wide_per_100g protein ON protein.fdc_id = firsts.fdc_id AND protein.nutrient_col =
    (SELECT min(nutrient_col) FROM wide_per_100g WHERE nutrient_col ILIKE 'protein (g%')
LEFT JOIN wide_per_100g energy ON energy.fdc_id = firsts.fdc_id AND energy.nutrient_col = 'Energy_kcal_canonical'
