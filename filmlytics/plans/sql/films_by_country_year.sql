-- Per year up to 2020: top ten countries (ties by country) plus one 'other' row for the rest.
WITH eff AS (
    SELECT * FROM films QUALIFY row_number() OVER (PARTITION BY data.filmId ORDER BY _id) = 1
), dated AS (
    SELECT TRY_CAST(data.year AS INTEGER) AS year, data.countries AS countries
    FROM eff WHERE regexp_full_match(data.year, '[0-9]+') AND TRY_CAST(data.year AS INTEGER) IS NOT NULL
), c AS (
    SELECT year, t.c.country AS country, count(*) AS n_films
    FROM dated, unnest(dated.countries) AS t(c)
    WHERE year <= 2020 AND t.c.country IS NOT NULL AND t.c.country <> ''
    GROUP BY 1, 2
), r AS (
    SELECT year, country, n_films, row_number() OVER (PARTITION BY year ORDER BY n_films DESC, country) AS rn FROM c
)
SELECT year, CAST(rn AS INTEGER) AS rank, country, n_films FROM r WHERE rn <= 10
UNION ALL
SELECT year, 11 AS rank, 'Другие страны' AS country, CAST(sum(n_films) AS BIGINT) AS n_films FROM r WHERE rn > 10 GROUP BY year
