-- uses: profile_terms
WITH counted AS (
    SELECT token, count(DISTINCT id) AS n_foods FROM profile_terms WHERE field = 'description' GROUP BY ALL
)
SELECT left(token, n) AS prefix,
       (row_number() OVER (PARTITION BY left(token, n) ORDER BY n_foods DESC, token))::INTEGER AS position,
       token, n_foods
FROM counted JOIN range(1, 13) AS lengths(n) ON n <= length(token)
QUALIFY position <= 5
