SELECT fdc_id, nutrient_id, count(*) AS n_rows, count(DISTINCT value) AS n_amounts,
       arg_min(value, row_seq) AS first_amount, arg_max(value, row_seq) AS last_amount,
       min(value) AS min_amount, max(value) AS max_amount, n_amounts > 1 AS conflicting
FROM (SELECT *, CASE WHEN isfinite(amount) THEN amount END AS value FROM food_nutrient)
WHERE fdc_id IS NOT NULL AND nutrient_id IS NOT NULL
GROUP BY fdc_id, nutrient_id HAVING n_rows > 1
