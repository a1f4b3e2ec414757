-- Yearly film counts per age limit, years up to 2019.
WITH eff AS (
    SELECT * FROM films QUALIFY row_number() OVER (PARTITION BY data.filmId ORDER BY _id) = 1
)
SELECT data.ratingAgeLimits AS age_limit, TRY_CAST(data.year AS INTEGER) AS year, count(*) AS n_films
FROM eff
WHERE data.ratingAgeLimits IS NOT NULL AND regexp_full_match(data.year, '[0-9]+')
  AND TRY_CAST(data.year AS INTEGER) <= 2019
GROUP BY 1, 2
