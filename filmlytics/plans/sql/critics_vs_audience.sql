-- Spearman's rho (mean ranks for ties) and the ordinal-rank line: critics' score against positive-review share.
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
), s AS (
    SELECT count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_samp(x_avg) > 0 AND stddev_samp(y_avg) > 0 THEN corr(x_avg, y_avg) END AS rho,
           regr_slope(y_rank, x_rank) AS slope, regr_intercept(y_rank, x_rank) AS intercept
    FROM r
)
SELECT n, rho, round_even(rho, 2) AS rho_2, slope, intercept FROM s
