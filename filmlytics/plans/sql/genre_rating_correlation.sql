-- Per genre, Spearman's rho between IMDb and site rating (mean ranks within the genre).
WITH eff AS (
    SELECT * FROM films QUALIFY row_number() OVER (PARTITION BY data.filmId ORDER BY _id) = 1
), rows AS (
    SELECT DISTINCT _id, t.g.genre AS genre, rating.ratingImdb AS x, rating.rating AS y
    FROM eff, unnest(eff.data.genres) AS t(g)
    WHERE rating.ratingImdb IS NOT NULL AND rating.ratingImdb <> 0 AND rating.rating IS NOT NULL AND rating.rating <> 0
      AND t.g.genre IS NOT NULL
), r AS (
    SELECT genre,
           rank() OVER (PARTITION BY genre ORDER BY x) + (count(*) OVER (PARTITION BY genre, x) - 1) / 2.0 AS xa,
           rank() OVER (PARTITION BY genre ORDER BY y) + (count(*) OVER (PARTITION BY genre, y) - 1) / 2.0 AS ya
    FROM rows
)
SELECT genre, count(*) AS n,
       CASE WHEN count(*) >= 2 AND stddev_samp(xa) > 0 AND stddev_samp(ya) > 0 THEN corr(xa, ya) END AS rho
FROM r GROUP BY genre
