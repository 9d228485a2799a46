-- uses: profile_terms
SELECT term, id AS fdc_id, field, count(*) AS tf, list(pos ORDER BY pos) AS positions,
       (sum(count(*)) OVER (PARTITION BY id))::BIGINT AS doc_length
FROM profile_terms GROUP BY term, id, field
