-- Mean site rating per year for the Russian Empire, early Russian state, USSR and Russia.
WITH eff AS (
    SELECT * FROM films QUALIFY row_number() OVER (PARTITION BY data.filmId ORDER BY _id) = 1
), rated AS (
    SELECT TRY_CAST(data.year AS INTEGER) AS year, rating.rating AS rating, data.countries AS countries
    FROM eff
    WHERE rating.rating IS NOT NULL AND rating.rating <> 0 AND regexp_full_match(data.year, '[0-9]+')
      AND TRY_CAST(data.year AS INTEGER) IS NOT NULL
), e AS (
    SELECT year, rating,
           CASE WHEN t.c.country = 'Россия' AND year < 1991 THEN 'РСФСР / Российское государство' ELSE t.c.country END AS era
    FROM rated, unnest(rated.countries) AS t(c)
    WHERE t.c.country IN ('Российская империя', 'СССР', 'Россия')
)
SELECT era, year, avg(rating) AS avg_rating, count(*) AS n_films,
       CAST(CASE era WHEN 'Российская империя' THEN 1 WHEN 'РСФСР / Российское государство' THEN 2
                     WHEN 'СССР' THEN 3 WHEN 'Россия' THEN 4 END AS INTEGER) AS era_order
FROM e GROUP BY era, year
