-- uses: item_details
SELECT fdc_id,
       row_number() OVER (PARTITION BY fdc_id ORDER BY value_basis, nutrient_name NULLS LAST, row_seq) AS position,
       row_seq, nutrient_name, nutrient_unit, amount_value_custom, value_basis, value_basis_unit,
       standardized_ref_value, standardized_ref_unit, serving_label
FROM item_details
