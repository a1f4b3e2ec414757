-- Moments of the ordinal-rank points of both rating pairs.
WITH eff AS (
    SELECT * FROM films QUALIFY row_number() OVER (PARTITION BY data.filmId ORDER BY _id) = 1
), ca AS (
    SELECT _id,
           TRY_CAST(left(rating.ratingFilmCritics, length(rating.ratingFilmCritics) - 1) AS DOUBLE) AS x,
           TRY_CAST(left(review.reviewAllPositiveRatio, length(review.reviewAllPositiveRatio) - 1) AS DOUBLE) AS y
    FROM eff
    WHERE rating.ratingFilmCritics IS NOT NULL AND rating.ratingFilmCritics <> ''
      AND review.reviewAllPositiveRatio IS NOT NULL AND review.reviewAllPositiveRatio <> ''
), im AS (
    SELECT _id, rating.ratingImdb AS x, rating.rating AS y
    FROM eff
    WHERE rating.ratingImdb IS NOT NULL AND rating.ratingImdb <> 0 AND rating.rating IS NOT NULL AND rating.rating <> 0
), pts AS (
    SELECT 'critics_audience' AS pair, row_number() OVER (ORDER BY x, _id) AS xr, row_number() OVER (ORDER BY y, _id) AS yr
    FROM ca WHERE x IS NOT NULL AND y IS NOT NULL
    UNION ALL
    SELECT 'imdb_site' AS pair, row_number() OVER (ORDER BY x, _id) AS xr, row_number() OVER (ORDER BY y, _id) AS yr
    FROM im
), m AS (
    SELECT pair, count(*) AS n, avg(xr) AS mean_x, avg(yr) AS mean_y, var_samp(xr) AS var_x, var_samp(yr) AS var_y,
           covar_samp(xr, yr) AS cov_xy
    FROM pts GROUP BY pair
)
SELECT pair, n,
       CASE WHEN n >= 2 THEN mean_x END AS mean_x, CASE WHEN n >= 2 THEN mean_y END AS mean_y,
       CASE WHEN n >= 2 THEN var_x END AS var_x, CASE WHEN n >= 2 THEN var_y END AS var_y,
       CASE WHEN n >= 2 THEN cov_xy END AS cov_xy,
       CASE WHEN n >= 2 THEN sqrt(var_x) END AS sd_x, CASE WHEN n >= 2 THEN sqrt(var_y) END AS sd_y,
       CASE WHEN n >= 2 AND var_x > 0 AND var_y > 0 THEN cov_xy / (sqrt(var_x) * sqrt(var_y)) END AS r
FROM m
