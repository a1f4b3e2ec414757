-- The wide CSV read back: one row per column, index = rank - 1.
WITH eff AS (
    SELECT * FROM films QUALIFY row_number() OVER (PARTITION BY data.filmId ORDER BY _id) = 1
), c AS (
    SELECT t.c.country AS country, count(*) AS n_films
    FROM eff, unnest(eff.data.countries) AS t(c)
    WHERE t.c.country IS NOT NULL
    GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY n_films DESC, country) - 1 AS INTEGER) AS column_index, country, n_films
FROM c
