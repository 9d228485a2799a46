-- uses: archive_lines
WITH cells AS (
    SELECT r.dump_name, r.file_name, generate_subscripts(h.fields, 1) AS place, unnest(h.fields) AS column_name,
           r.fields
    FROM archive_lines r JOIN archive_lines h ON h.file_id = r.file_id AND h.kind = 'header'
    WHERE r.kind = 'record' AND r.text <> '' AND len(r.fields) <= len(h.fields)
)
SELECT dump_name, file_name, place::INTEGER AS column_no, column_name, count(*) AS n_records,
       count(*) FILTER (value <> '') AS n_filled,
       count(*) FILTER (regexp_full_match(value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                        AND isfinite(TRY_CAST(value AS DOUBLE))) AS n_numbers,
       coalesce(max(length(value)), 0)::INTEGER AS max_length
FROM (SELECT *, fields[place] AS value FROM cells) GROUP BY ALL
