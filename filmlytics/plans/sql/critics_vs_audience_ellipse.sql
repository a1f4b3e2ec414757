-- The 1.96-sigma covariance ellipse of the ordinal-rank scatter, 100 points: critics' score against positive-review share.
WITH eff AS (
    SELECT * FROM films QUALIFY row_number() OVER (PARTITION BY data.filmId ORDER BY _id) = 1
), v AS (
    SELECT _id, data.filmId AS film_id,
           TRY_CAST(left(rating.ratingFilmCritics, length(rating.ratingFilmCritics) - 1) AS DOUBLE) AS x,
           TRY_CAST(left(review.reviewAllPositiveRatio, length(review.reviewAllPositiveRatio) - 1) AS DOUBLE) AS y
    FROM eff
    WHERE rating.ratingFilmCritics IS NOT NULL AND rating.ratingFilmCritics <> ''
      AND review.reviewAllPositiveRatio IS NOT NULL AND review.reviewAllPositiveRatio <> ''
), k AS (
    SELECT * FROM v WHERE x IS NOT NULL AND y IS NOT NULL
), r AS (
    SELECT film_id, x, y,
           row_number() OVER (ORDER BY x, _id) AS x_rank,
           row_number() OVER (ORDER BY y, _id) AS y_rank,
           rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS x_avg,
           rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS y_avg
    FROM k
), m AS (
    SELECT count(*) AS n, avg(x_rank) AS mx, avg(y_rank) AS my,
           stddev_samp(x_rank) AS sx, stddev_samp(y_rank) AS sy,
           CASE WHEN stddev_samp(x_rank) > 0 AND stddev_samp(y_rank) > 0 THEN corr(x_rank, y_rank) END AS r
    FROM r
), t AS (
    SELECT i, 2 * pi() * i / 99 AS a FROM range(100) AS g(i)
)
SELECT CAST(i AS INTEGER) AS i,
       mx + 1.96 * sx * (sqrt(1 + r) * cos(a) - sqrt(1 - r) * sin(a)) / sqrt(2) AS x,
       my + 1.96 * sy * (sqrt(1 + r) * cos(a) + sqrt(1 - r) * sin(a)) / sqrt(2) AS y
FROM m, t
WHERE n >= 2 AND r IS NOT NULL
