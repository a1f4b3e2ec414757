-- Films per unordered pair of distinct listed countries ('' excluded).
WITH eff AS (
    SELECT * FROM films QUALIFY row_number() OVER (PARTITION BY data.filmId ORDER BY _id) = 1
), e AS (
    SELECT DISTINCT _id, t.c.country AS country
    FROM eff, unnest(eff.data.countries) AS t(c)
    WHERE t.c.country IS NOT NULL AND t.c.country <> ''
)
SELECT a.country AS country_a, b.country AS country_b, count(*) AS n_films
FROM e AS a JOIN e AS b ON a._id = b._id AND a.country < b.country
GROUP BY 1, 2
