-- Mean site rating and entries per (country, year), '' excluded.
WITH eff AS (
    SELECT * FROM films QUALIFY row_number() OVER (PARTITION BY data.filmId ORDER BY _id) = 1
), rated AS (
    SELECT TRY_CAST(data.year AS INTEGER) AS year, rating.rating AS rating, data.countries AS countries
    FROM eff
    WHERE rating.rating IS NOT NULL AND rating.rating <> 0 AND regexp_full_match(data.year, '[0-9]+')
      AND TRY_CAST(data.year AS INTEGER) IS NOT NULL
)
SELECT t.c.country AS country, year, avg(rating) AS avg_rating, count(*) AS n_films
FROM rated, unnest(rated.countries) AS t(c)
WHERE t.c.country IS NOT NULL AND t.c.country <> ''
GROUP BY 1, 2
