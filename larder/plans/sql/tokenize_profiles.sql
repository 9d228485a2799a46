-- uses: profile_terms
SELECT id AS fdc_id, field, pos, token FROM profile_terms
