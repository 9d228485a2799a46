WITH cut AS (
    SELECT fdc_id, regexp_extract_all(ingredients || ',', '[^,;:.\n()\[\]]*[,;:.\n()\[\]]') AS pieces FROM branded_food
), listed AS (
    SELECT fdc_id, pieces, generate_subscripts(pieces, 1) AS i, unnest(pieces) AS piece FROM cut
)
SELECT fdc_id, (row_number() OVER (PARTITION BY fdc_id ORDER BY i))::INTEGER AS position,
       trim(regexp_replace(lower(left(piece, -1)), '[\t-\r\x85\pZ]+', ' ', 'g'), ' ') AS ingredient,
       list_reduce([CASE WHEN right(p, 1) IN ('(', '[') THEN 1 WHEN right(p, 1) IN (')', ']') THEN -1 ELSE 0 END
                    FOR p IN pieces[:i - 1]],
                   lambda open, step: greatest(open + step, 0), 0) AS depth
FROM listed WHERE ingredient <> '' AND piece NOT LIKE '%:'
