WITH labels AS (
    SELECT *, CASE WHEN isfinite(serving_size) AND serving_size > 0 THEN serving_size END AS valid_size,
           lower(regexp_replace(serving_size_unit, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS unit
    FROM branded_food
)
SELECT fdc_id,
       CASE WHEN unit IN ('g', 'gram', 'grams') THEN 'g'
            WHEN unit IN ('ml', 'milliliter', 'milliliters') THEN 'ml'
            WHEN unit IN ('l', 'liter', 'litre', 'liters', 'litres') THEN 'l'
            WHEN unit IN ('fl oz', 'floz', 'fluid ounce', 'fluid ounces') THEN 'fl_oz'
            ELSE 'other' END AS unit_class,
       CASE WHEN unit_class = 'g' THEN valid_size END AS serving_size_g,
       valid_size * CASE unit_class WHEN 'ml' THEN 1 WHEN 'l' THEN 1000 WHEN 'fl_oz' THEN 29.5735295625e0 END
           AS serving_size_ml,
       CASE WHEN valid_size IS NOT NULL AND serving_size_unit <> ''
            THEN regexp_replace(regexp_replace(valid_size::VARCHAR, '\.0$', '') || ' ' || serving_size_unit,
                                '[\t-\r\x85\pZ]+$', '')
            ELSE nullif(household_serving_fulltext, '') END AS serving_text
FROM labels
