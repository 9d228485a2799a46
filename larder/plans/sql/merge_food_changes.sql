WITH winners AS (
    SELECT * FROM food_change WHERE fdc_id IS NOT NULL AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY fdc_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT fdc_id, data_type, description, food_category_id, publication_date, NULL::BIGINT AS last_change_id
FROM food ANTI JOIN winners USING (fdc_id)
UNION ALL
SELECT fdc_id, w.data_type, w.description, w.food_category_id, publication_date, change_id
FROM winners w LEFT JOIN food USING (fdc_id) WHERE change_type = 'upsert'
