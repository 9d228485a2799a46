-- Every header and record of the archive with its fields, which are null if its quoting is broken.
WITH lines(file_id, kind, seq, text) AS (
    SELECT file_id, 'header', 0, regexp_replace(header_line, '^\x{FEFF}', '') FROM dump_file
    UNION ALL
    SELECT file_id, 'lookup', generate_subscripts(lookup_records, 1), unnest(lookup_records) FROM dump_file
    UNION ALL
    SELECT file_id, 'record', record_seq, record_text FROM dump_record
)
SELECT lines.*, dump_name, file_name,
       CASE WHEN regexp_full_match(text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+')
            THEN [IF(f LIKE '"%', replace(f[2:-3], '""', '"'), left(f, -1))
                  FOR f IN regexp_extract_all(text || ',', '("([^"]|"")*"|[^",\r\n]*),')] END AS fields
FROM lines JOIN dump_file USING (file_id)
