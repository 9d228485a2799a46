SELECT m.row_seq, m.fdc_id, m.nutrient_id, nullif(n.nutrient_nbr, '') AS nutrient_number,
       nullif(n.name, '') AS nutrient_name, nullif(n.unit_name, '') AS nutrient_unit,
       CASE WHEN isfinite(n.rank) THEN n.rank END AS nutrient_rank,
       concat(nutrient_name, ' (' || nutrient_unit || ')') AS nutrient_col,
       m.derivation_id, nullif(d.code, '') AS derivation_code, nullif(d.description, '') AS derivation_desc,
       d.source_id, nullif(s.code, '') AS source_code, nullif(s.description, '') AS source_desc
FROM food_nutrient m
LEFT JOIN nutrient n ON n.id = m.nutrient_id
LEFT JOIN food_nutrient_derivation d ON d.id = m.derivation_id
LEFT JOIN food_nutrient_source s ON s.id = d.source_id
