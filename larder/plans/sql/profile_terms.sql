-- uses: food_profiles
WITH texts AS (
    SELECT fdc_id AS id, field, text FROM food_profiles
    UNPIVOT (text FOR field IN (description, brand_owner, brand_name, food_category, ingredients, search_text))
)
SELECT * FROM ({{analyzed_texts}})
