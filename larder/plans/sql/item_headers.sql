-- uses: item_details
SELECT fdc_id, description,
       array_to_string(list_filter([brand_owner, brand_name, food_category, data_type_norm],
                                   lambda part: regexp_matches(part, '[^\t-\r\x85\pZ]')), ' • ') AS caption,
       CASE WHEN regexp_matches(ingredients, '[^\t-\r\x85\pZ]') THEN ingredients END AS ingredients,
       count(*) OVER (PARTITION BY fdc_id) AS n_measurements
FROM item_details
QUALIFY row_number() OVER (PARTITION BY fdc_id ORDER BY row_seq) = 1
