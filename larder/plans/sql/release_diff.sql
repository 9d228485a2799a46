-- uses: read_measurement_files
WITH releases AS (
    SELECT dump_name, lag(dump_name) OVER (ORDER BY dump_name) AS previous_dump
    FROM (SELECT DISTINCT dump_name FROM dump_file WHERE file_name = 'food_nutrient.csv')
    QUALIFY previous_dump IS NOT NULL
), amounts AS (
    SELECT dump_name AS own_dump, fdc_id, nutrient_id, arg_min(amount, record_seq) AS amount
    FROM read_measurement_files WHERE fdc_id IS NOT NULL AND nutrient_id IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
)
SELECT dump_name, previous_dump, fdc_id, nutrient_id,
       CASE WHEN earlier.amount IS NULL THEN 'added' WHEN later.amount IS NULL THEN 'removed' ELSE 'revised' END
           AS change_kind,
       earlier.amount AS old_amount, later.amount AS new_amount
FROM (FROM releases JOIN amounts ON own_dump = previous_dump) earlier
FULL JOIN (FROM releases JOIN amounts ON own_dump = dump_name) later
    USING (dump_name, previous_dump, fdc_id, nutrient_id)
WHERE old_amount IS DISTINCT FROM new_amount
