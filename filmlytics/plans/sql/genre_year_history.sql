-- Yearly counts per genre element, digit-only years up to 2019.
WITH eff AS (
    SELECT * FROM films QUALIFY row_number() OVER (PARTITION BY data.filmId ORDER BY _id) = 1
), dated AS (
    SELECT TRY_CAST(data.year AS INTEGER) AS year, data.genres AS genres
    FROM eff WHERE regexp_full_match(data.year, '[0-9]+')
)
SELECT t.g.genre AS genre, year, count(*) AS n_films
FROM dated, unnest(dated.genres) AS t(g)
WHERE year <= 2019 AND t.g.genre IS NOT NULL
GROUP BY 1, 2
