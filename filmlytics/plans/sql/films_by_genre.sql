-- Films per genre element, ranked by count, ties by genre.
WITH eff AS (
    SELECT * FROM films QUALIFY row_number() OVER (PARTITION BY data.filmId ORDER BY _id) = 1
), c AS (
    SELECT t.g.genre AS genre, count(*) AS n_films
    FROM eff, unnest(eff.data.genres) AS t(g)
    WHERE t.g.genre IS NOT NULL
    GROUP BY 1
)
SELECT genre, n_films, CAST(row_number() OVER (ORDER BY n_films DESC, genre) AS INTEGER) AS position FROM c
