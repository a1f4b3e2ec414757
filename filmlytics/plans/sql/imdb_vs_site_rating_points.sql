-- Per film: values, ordinal ranks (ties by _id) and the fitted rank line: IMDb rating against site rating.
WITH eff AS (
    SELECT * FROM films QUALIFY row_number() OVER (PARTITION BY data.filmId ORDER BY _id) = 1
), v AS (
    SELECT _id, data.filmId AS film_id, rating.ratingImdb AS x, rating.rating AS y
    FROM eff
    WHERE rating.ratingImdb IS NOT NULL AND rating.ratingImdb <> 0 AND rating.rating IS NOT NULL AND rating.rating <> 0
), k AS (
    SELECT * FROM v WHERE x IS NOT NULL AND y IS NOT NULL
), r AS (
    SELECT film_id, x, y,
           row_number() OVER (ORDER BY x, _id) AS x_rank,
           row_number() OVER (ORDER BY y, _id) AS y_rank,
           rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS x_avg,
           rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS y_avg
    FROM k
)
SELECT film_id, x AS x_value, y AS y_value, x_rank, y_rank,
       regr_slope(y_rank, x_rank) OVER () * x_rank + regr_intercept(y_rank, x_rank) OVER () AS fitted
FROM r
