-- uses: logged_rankings, food_profiles
SELECT query_text, facet, facet_value, count(*) AS n_foods
FROM (SELECT query_text, data_type_norm, food_category FROM logged_rankings JOIN food_profiles USING (fdc_id))
UNPIVOT INCLUDE NULLS (facet_value FOR facet IN (data_type_norm, food_category))
GROUP BY ALL
