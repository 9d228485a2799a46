-- uses: archive_lines
WITH expected AS (
    SELECT dump_name, unnest(['food.csv', 'nutrient.csv', 'food_nutrient.csv', 'food_category.csv',
        'branded_food.csv', 'food_nutrient_derivation.csv', 'food_nutrient_source.csv']) AS file_name
    FROM (SELECT DISTINCT dump_name FROM dump_file)
), found AS (
    SELECT dump_name, file_name, file_name IN ('food.csv', 'nutrient.csv', 'food_nutrient.csv') AS required,
           count(kind) > 0 AS present, coalesce(any_value(fields) FILTER (kind = 'header'), []) AS column_names,
           count(*) FILTER (kind <> 'header') AS n_records
    FROM expected LEFT JOIN archive_lines USING (dump_name, file_name) GROUP BY dump_name, file_name
)
SELECT *, bool_and(present OR NOT required) OVER (PARTITION BY dump_name) AS loadable FROM found
