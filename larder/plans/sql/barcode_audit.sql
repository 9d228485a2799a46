WITH labels AS (
    SELECT nullif(lower(regexp_replace(brand_owner, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), '') AS owner_key,
           ltrim(regexp_replace(gtin_upc, '[\t-\r\x85\pZ-]', '', 'g'), '0') AS digits,
           CASE WHEN regexp_matches(gtin_upc, '[^\t-\r\x85\pZ]') IS NOT TRUE THEN 'missing'
                WHEN NOT regexp_full_match(digits, '[0-9]{1,14}') THEN 'malformed'
                WHEN len(regexp_extract_all(gtin_upc, '[0-9]')) < 8 THEN 'malformed'
                WHEN list_sum([digits[-i]::INTEGER * IF(i % 2 = 0, 3, 1)
                               FOR i IN range(1, length(digits) + 1)]) % 10 = 0
                    THEN 'valid'
                ELSE 'bad_check_digit' END AS state
    FROM branded_food
)
SELECT owner_key, count(*) AS n_labels, count(*) FILTER (state = 'missing') AS n_missing,
       count(*) FILTER (state = 'malformed') AS n_malformed,
       count(*) FILTER (state = 'bad_check_digit') AS n_bad_check_digit, count(*) FILTER (state = 'valid') AS n_valid
FROM labels GROUP BY ALL
