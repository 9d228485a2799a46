-- One row per token of texts(id, field, text), with its position and stem.
WITH runs AS (
    SELECT id, field,
           regexp_extract_all(regexp_replace(lower(text), '[\x{300}-\x{36F}]', '', 'g'), '[\pL\pN\p{Co}]+') AS found
    FROM texts
), placed AS MATERIALIZED (
    SELECT id, field, (generate_subscripts(found, 1) - 1)::INTEGER AS pos, unnest(found) AS accented FROM runs
), folded AS MATERIALIZED (
    SELECT accented,
           array_to_string(list_transform(regexp_extract_all(accented, '.'),
               lambda c: IF(regexp_full_match(strip_accents(c), '[a-z]'), strip_accents(c), c)), '') AS token
    FROM (SELECT DISTINCT accented FROM placed)
), words AS (SELECT DISTINCT token FROM folded)
SELECT id, field, pos, token, term FROM placed JOIN folded USING (accented) JOIN ({{porter_stems}}) USING (token)
