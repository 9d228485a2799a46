-- uses: item_details
SELECT fdc_id, value_basis AS panel,
       row_number() OVER (PARTITION BY fdc_id, value_basis ORDER BY nutrient_name NULLS LAST, row_seq) AS position,
       row_seq, nutrient_name, nutrient_unit, amount_value_custom AS value
FROM item_details WHERE value_basis <> 'per_serving'
