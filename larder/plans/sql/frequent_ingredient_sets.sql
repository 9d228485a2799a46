-- uses: ingredient_entries
WITH baskets AS (SELECT DISTINCT fdc_id, ingredient FROM ingredient_entries), total AS (
    SELECT count(DISTINCT fdc_id) AS n FROM baskets
), items AS (
    SELECT fdc_id, ingredient AS name, count(*) OVER (PARTITION BY ingredient) AS n_lists, n_lists / n AS share
    FROM baskets, total QUALIFY 100 * n_lists >= n
), combinations(members, expected) AS (
    SELECT [name], share FROM items
    UNION ALL
    SELECT [a.name, b.name], a.share * b.share FROM items a JOIN items b USING (fdc_id) WHERE a.name < b.name
    UNION ALL
    SELECT [a.name, b.name, c.name], a.share * b.share * c.share
    FROM items a JOIN items b USING (fdc_id) JOIN items c USING (fdc_id) WHERE a.name < b.name AND b.name < c.name
)
SELECT array_to_string(members, ', ') AS ingredient_set, len(members)::INTEGER AS set_size, count(*) AS n_foods,
       n_foods / n AS support, support / expected AS lift
FROM combinations, total
GROUP BY members, expected, n HAVING n_foods >= 2 AND 100 * n_foods >= n
