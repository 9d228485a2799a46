-- Every record with its fault, if any, and its text, numbers and integers by column name.
-- uses: archive_lines
WITH bound AS (
    SELECT r.*, coalesce(h.fields, []) AS header, list_sort(list_distinct(header)) AS names
    FROM archive_lines r JOIN archive_lines h ON h.file_id = r.file_id AND h.kind = 'header' AND r.kind <> 'header'
), picked AS (
    SELECT *, [nullif(fields[list_position(header, name)], '') FOR name IN names] AS cells FROM bound
), numeric AS (
    SELECT *, [CASE WHEN regexp_full_match(c, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                         AND isfinite(TRY_CAST(c AS DOUBLE)) THEN c END FOR c IN cells] AS numerals
    FROM picked
)
SELECT dump_name, file_name, kind, seq, text AS record_text, header,
       row_number() OVER (ORDER BY kind, seq) AS place,
       CASE WHEN coalesce(text, '') = '' THEN 'empty' WHEN fields IS NULL THEN 'broken_quoting'
            WHEN len(fields) > len(header) THEN 'too_many_fields' END AS fault,
       map(names, cells) AS texts, map(names, [c::DOUBLE FOR c IN numerals]) AS numbers,
       map(names, [CASE WHEN c::DOUBLE % 1 = 0 THEN TRY_CAST(c AS BIGINT) END FOR c IN numerals]) AS integers
FROM numeric
