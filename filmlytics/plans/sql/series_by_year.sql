-- Series and shows on air per type and year up to 2020, those that began, and their mean rating.
WITH eff AS (
    SELECT * FROM films QUALIFY row_number() OVER (PARTITION BY data.filmId ORDER BY _id) = 1
), titles AS (
    SELECT data.type AS type, nullif(rating.rating, 0) AS rating,
           TRY_CAST(left(data.year, 4) AS INTEGER) AS first_year,
           CASE WHEN length(data.year) = 4 THEN TRY_CAST(data.year AS INTEGER)
                WHEN ends_with(data.year, '...') THEN 9999
                ELSE TRY_CAST(right(data.year, 4) AS INTEGER) END AS last_year
    FROM eff
    WHERE data.type IN ('TV_SERIES', 'MINI_SERIES', 'TV_SHOW')
      AND regexp_full_match(data.year, '[0-9]{4}(-([0-9]{4}|\.\.\.))?')
)
SELECT type, CAST(y.year AS INTEGER) AS year, count(*) AS n_on_air,
       count(*) FILTER (WHERE y.year = first_year) AS n_started, avg(rating) AS avg_rating
FROM titles JOIN range(0, 2021) AS y(year) ON y.year BETWEEN first_year AND last_year
GROUP BY 1, 2
