-- The stem of every token in words(token). A word's shape spells it with c and v for consonant and vowel.
WITH rules AS (
    SELECT step, split_part(rule, '>', 1) AS suffix, split_part(rule, '>', 2) AS shorter
    FROM (VALUES
        (2, 'ational>ate tional>tion enci>ence anci>ance izer>ize bli>ble alli>al entli>ent eli>e ousli>ous'),
        (2, 'ization>ize ation>ate ator>ate alism>al iveness>ive fulness>ful ousness>ous aliti>al iviti>ive'),
        (2, 'biliti>ble logi>log'),
        (3, 'icate>ic ative alize>al iciti>ic ical>ic ful ness'),
        (4, 'al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize')
    ) AS steps(step, listed), unnest(string_split(listed, ' ')) AS split(rule)
), step1a AS MATERIALIZED (
    SELECT token,
           CASE WHEN token LIKE '%sses' OR token LIKE '%ies' THEN left(token, -2)
                WHEN token LIKE '%s' AND token NOT LIKE '%ss' THEN left(token, -1) ELSE token END AS w,
           regexp_replace(regexp_replace(regexp_replace(w, '[^aeiouy]', 'c', 'g'),
               '(^|[aeiouy])y', '\1c', 'g'), '[^c]', 'v', 'g') AS shape,
           regexp_replace(w, '(eed|ed|ing)$', '') AS base, left(shape, length(base)) AS base_shape
    FROM words
), step1b AS MATERIALIZED (
    SELECT token,
           CASE WHEN w LIKE '%eed' THEN IF(base_shape LIKE '%vc%', base || 'ee', w)
                WHEN base = w OR base_shape NOT LIKE '%v%' THEN w
                WHEN regexp_matches(base, '(at|bl|iz)$') THEN base || 'e'
                WHEN base[-1] = base[-2] AND base_shape LIKE '%cc'
                    THEN IF(base[-1] IN ('l', 's', 'z'), base, left(base, -1))
                WHEN regexp_full_match(base_shape, 'c+vc') AND base[-1] NOT IN ('w', 'x', 'y') THEN base || 'e'
                ELSE base END AS word,
           regexp_replace(regexp_replace(regexp_replace(word, '[^aeiouy]', 'c', 'g'),
               '(^|[aeiouy])y', '\1c', 'g'), '[^c]', 'v', 'g') AS word_shape
    FROM step1a
), step1 AS MATERIALIZED (
    SELECT token, IF(word LIKE '%y' AND word_shape LIKE '%v%_', left(word, -1) || 'i', word) AS w1,
           regexp_replace(regexp_replace(regexp_replace(w1, '[^aeiouy]', 'c', 'g'),
               '(^|[aeiouy])y', '\1c', 'g'), '[^c]', 'v', 'g') AS shape1
    FROM step1b
), step2 AS MATERIALIZED (
    SELECT token, IF(left(shape1, -length(suffix)) LIKE '%vc%', left(w1, -length(suffix)) || shorter, w1) AS w2,
           regexp_replace(regexp_replace(regexp_replace(w2, '[^aeiouy]', 'c', 'g'),
               '(^|[aeiouy])y', '\1c', 'g'), '[^c]', 'v', 'g') AS shape2
    FROM step1 LEFT JOIN rules ON step = 2 AND ends_with(w1, suffix)
    QUALIFY row_number() OVER (PARTITION BY token ORDER BY length(suffix) DESC) = 1
), step3 AS MATERIALIZED (
    SELECT token, IF(left(shape2, -length(suffix)) LIKE '%vc%', left(w2, -length(suffix)) || shorter, w2) AS w3,
           regexp_replace(regexp_replace(regexp_replace(w3, '[^aeiouy]', 'c', 'g'),
               '(^|[aeiouy])y', '\1c', 'g'), '[^c]', 'v', 'g') AS shape3
    FROM step2 LEFT JOIN rules ON step = 3 AND ends_with(w2, suffix)
    QUALIFY row_number() OVER (PARTITION BY token ORDER BY length(suffix) DESC) = 1
), step4 AS MATERIALIZED (
    SELECT token,
           IF(left(shape3, -length(suffix)) LIKE '%vc%vc%' AND (suffix <> 'ion' OR w3[-4] IN ('s', 't')),
              left(w3, -length(suffix)), w3) AS w4,
           regexp_replace(regexp_replace(regexp_replace(w4, '[^aeiouy]', 'c', 'g'),
               '(^|[aeiouy])y', '\1c', 'g'), '[^c]', 'v', 'g') AS shape4
    FROM step3 LEFT JOIN rules ON step = 4 AND ends_with(w3, suffix)
    QUALIFY row_number() OVER (PARTITION BY token ORDER BY length(suffix) DESC) = 1
), step5 AS (
    SELECT token, shape4,
           IF(w4 LIKE '%e' AND shape4 LIKE '%vc%'
                  AND NOT (regexp_full_match(shape4, 'c+vcv') AND w4[-2] NOT IN ('w', 'x', 'y')),
              left(w4, -1), w4) AS w5
    FROM step4
)
SELECT token,
       CASE WHEN strlen(token) NOT BETWEEN 3 AND 64 THEN token
            WHEN w5 LIKE '%ll' AND shape4 LIKE '%vc%vc%' THEN left(w5, -1) ELSE w5 END AS term
FROM step5
