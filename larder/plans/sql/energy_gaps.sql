-- uses: wide_per_100g
WITH cells AS (
    SELECT *, CASE WHEN NOT isfinite(value) THEN NULL
                   WHEN nutrient_col ILIKE 'energy (kcal)%' THEN 1
                   WHEN nutrient_col ILIKE '%atwater specific%' AND nutrient_col ILIKE '%(kcal)%' THEN 2
                   WHEN nutrient_col ILIKE '%atwater general%' AND nutrient_col ILIKE '%(kcal)%' THEN 3
                   WHEN nutrient_col ILIKE 'energy (kj)%' THEN 4 END AS test
    FROM wide_per_100g
    WHERE fdc_id NOT IN (SELECT fdc_id FROM wide_per_100g WHERE nutrient_col = 'Energy_kcal_canonical')
)
SELECT fdc_id, data_type_norm, CASE WHEN test IS NOT NULL THEN nutrient_col END AS fallback_col,
       CASE WHEN test < 4 THEN value WHEN test = 4 THEN value / 4.184e0 END AS fallback_kcal
FROM cells
QUALIFY row_number() OVER (PARTITION BY fdc_id ORDER BY test NULLS LAST, nutrient_col) = 1
