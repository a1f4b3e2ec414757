-- The fifteen countries with most films, ties by country text.
WITH eff AS (
    SELECT * FROM films QUALIFY row_number() OVER (PARTITION BY data.filmId ORDER BY _id) = 1
), c AS (
    SELECT t.c.country AS country, count(*) AS n_films
    FROM eff, unnest(eff.data.countries) AS t(c)
    WHERE t.c.country IS NOT NULL
    GROUP BY 1
), r AS (
    SELECT CAST(row_number() OVER (ORDER BY n_films DESC, country) AS INTEGER) AS position, country, n_films FROM c
)
SELECT position, country, n_films FROM r WHERE position <= 15
