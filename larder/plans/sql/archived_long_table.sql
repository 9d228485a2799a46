-- Each combination of a measurement and its matching records is given keys of its own, and the
-- tables so made go through the rules for a single dump.
-- uses: archive_records, dump_inventory, read_measurement_files
WITH accepted AS MATERIALIZED (
    SELECT *, integers['id'] AS id, integers['fdc_id'] AS food_id FROM archive_records WHERE fault IS NULL
), combined AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY record_seq, n.place, f.place, c.place, b.place) AS key, m.*,
           f.texts AS f, c.texts AS c, b.texts AS b, n.texts AS n, d.texts AS d, s.texts AS s,
           b.numbers['serving_size'] AS serving_size, n.numbers['rank'] AS rank,
           n.texts[IF(list_contains(n.header, 'number'), 'number', 'nutrient_nbr')] AS nutrient_nbr,
           coalesce(m.source_id, d.integers['source_id']) AS linked_source_id
    FROM read_measurement_files m
    LEFT JOIN accepted n ON n.dump_name = m.dump_name AND n.file_name = 'nutrient.csv' AND n.id = m.nutrient_id
    LEFT JOIN accepted f ON f.dump_name = m.dump_name AND f.file_name = 'food.csv' AND f.food_id = m.fdc_id
    LEFT JOIN accepted c ON c.dump_name = m.dump_name AND c.file_name = 'food_category.csv'
                        AND c.texts['id'] = f.texts['food_category_id']
    LEFT JOIN accepted b ON b.dump_name = m.dump_name AND b.file_name = 'branded_food.csv' AND b.food_id = f.food_id
    LEFT JOIN accepted d ON d.dump_name = m.dump_name AND d.file_name = 'food_nutrient_derivation.csv'
                        AND d.id = m.derivation_id
    LEFT JOIN accepted s ON s.dump_name = m.dump_name AND s.file_name = 'food_nutrient_source.csv'
                        AND s.id = coalesce(m.source_id, d.integers['source_id'])
    WHERE m.dump_name IN (SELECT dump_name FROM dump_inventory WHERE loadable)
), food_nutrient AS (
    SELECT key AS row_seq, * REPLACE (key AS fdc_id, key AS nutrient_id, key AS derivation_id) FROM combined
), food AS (
    SELECT key AS fdc_id, f['data_type'] AS data_type, f['description'] AS description,
           key::VARCHAR AS food_category_id
    FROM combined
), food_category AS (
    SELECT key::VARCHAR AS id, c['description'] AS description FROM combined
), branded_food AS (
    SELECT key AS fdc_id, b['brand_owner'] AS brand_owner, b['brand_name'] AS brand_name,
           b['subbrand_name'] AS subbrand_name, b['gtin_upc'] AS gtin_upc, b['market_country'] AS market_country,
           b['ingredients'] AS ingredients, serving_size, b['serving_size_unit'] AS serving_size_unit,
           b['household_serving_fulltext'] AS household_serving_fulltext
    FROM combined
), nutrient AS (
    SELECT key AS id, n['name'] AS name, n['unit_name'] AS unit_name, nutrient_nbr, rank FROM combined
), food_nutrient_derivation AS (
    SELECT key AS id, d['code'] AS code, d['description'] AS description, key AS source_id FROM combined
), food_nutrient_source AS (
    SELECT key AS id, s['code'] AS code, s['description'] AS description FROM combined
)
SELECT k.dump_name, k.record_seq,
       built.* REPLACE (k.fdc_id AS fdc_id, k.nutrient_id AS nutrient_id, k.derivation_id AS derivation_id,
                        k.linked_source_id AS source_id)
FROM ({{long_table}}) built JOIN combined k ON k.key = built.row_seq
