SELECT f.fdc_id, nullif(f.description, '') AS description, nullif(f.data_type, '') AS data_type,
       CASE WHEN contains(lower(f.data_type), 'brand') THEN 'Branded'
            WHEN contains(lower(f.data_type), 'foundation') THEN 'Foundation'
            WHEN contains(lower(f.data_type), 'sr') AND contains(lower(f.data_type), 'legacy') THEN 'SR Legacy'
            WHEN regexp_matches(lower(f.data_type), 'fndds|survey') THEN 'Survey (FNDDS)'
            WHEN contains(lower(f.data_type), 'sub_sample') THEN 'Sub Sample'
            WHEN contains(lower(f.data_type), 'agricultural') THEN 'Agricultural Acquisition'
            ELSE 'Unknown' END AS data_type_norm,
       nullif(c.description, '') AS food_category,
       nullif(b.brand_owner, '') AS brand_owner, nullif(b.brand_name, '') AS brand_name,
       nullif(b.subbrand_name, '') AS subbrand_name, nullif(b.gtin_upc, '') AS gtin_upc,
       nullif(b.market_country, '') AS market_country, nullif(b.ingredients, '') AS ingredients
FROM food f
LEFT JOIN food_category c ON c.id = nullif(f.food_category_id, '')
LEFT JOIN branded_food b ON b.fdc_id = f.fdc_id
