-- uses: logged_rankings, food_profiles
SELECT * FROM (
    SELECT query_text, row_number() OVER (PARTITION BY query_text ORDER BY rank, fdc_id) AS position,
           fdc_id, description, data_type_norm, protein_g, rank
    FROM logged_rankings JOIN food_profiles USING (fdc_id)
    WHERE data_type_norm IN ('Branded', 'Foundation') AND protein_g >= 10
) WHERE position <= 30
