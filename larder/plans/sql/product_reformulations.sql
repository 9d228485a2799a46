-- uses: product_versions, finite_cells
WITH cells AS (SELECT * FROM product_versions JOIN finite_cells USING (fdc_id))
SELECT barcode, later.fdc_id, earlier.fdc_id AS previous_fdc_id, value_basis, nutrient_col,
       earlier.value AS old_value, later.value AS new_value
FROM cells later JOIN cells earlier USING (barcode, value_basis, nutrient_col)
WHERE later.version_no = earlier.version_no + 1 AND abs(new_value - old_value) > 0.1e0 * abs(old_value)
