WITH winners AS (
    SELECT * FROM food_nutrient_change
    WHERE fdc_id IS NOT NULL AND nutrient_id IS NOT NULL AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY fdc_id, nutrient_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT row_seq, fdc_id, nutrient_id, CASE WHEN isfinite(amount) THEN amount END AS amount,
       NULL::BIGINT AS last_change_id
FROM food_nutrient ANTI JOIN winners USING (fdc_id, nutrient_id)
UNION ALL
SELECT min(row_seq), fdc_id, nutrient_id, CASE WHEN isfinite(w.amount) THEN w.amount END, change_id
FROM winners w LEFT JOIN food_nutrient USING (fdc_id, nutrient_id) WHERE change_type = 'upsert' GROUP BY ALL
