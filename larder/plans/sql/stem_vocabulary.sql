-- uses: profile_terms
SELECT token, term, count(*) AS occurrences, count(DISTINCT id) AS n_foods FROM profile_terms GROUP BY ALL
