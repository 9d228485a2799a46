WITH asked AS (
    SELECT DISTINCT *, trim(regexp_replace(lower(query_text), '[\t-\r\x85\pZ]+', ' ', 'g'), ' ') AS to_key
    FROM search_request WHERE session_id IS NOT NULL AND to_key <> ''
), steps AS (
    SELECT *, lag(to_key) OVER visit AS from_key, lag(selected_fdc_id) OVER visit AS opened_before
    FROM asked WINDOW visit AS (PARTITION BY session_id ORDER BY requested_at, request_id)
)
SELECT from_key, to_key, count(*) AS n_rewrites, count(selected_fdc_id) AS n_opened
FROM steps WHERE from_key <> to_key AND opened_before IS NULL GROUP BY ALL
