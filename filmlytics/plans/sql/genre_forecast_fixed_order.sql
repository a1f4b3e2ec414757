-- History, anchor and a ten-year random-walk-with-drift forecast per genre (95% interval).
WITH eff AS (
    SELECT * FROM films QUALIFY row_number() OVER (PARTITION BY data.filmId ORDER BY _id) = 1
), dated AS (
    SELECT TRY_CAST(data.year AS INTEGER) AS year, data.genres AS genres
    FROM eff WHERE regexp_full_match(data.year, '[0-9]+')
), h AS (
    SELECT t.g.genre AS genre, year, count(*) AS n_films
    FROM dated, unnest(dated.genres) AS t(g)
    WHERE year <= 2019 AND t.g.genre IS NOT NULL
    GROUP BY 1, 2
), d AS (
    SELECT genre, year, n_films, n_films - lag(n_films) OVER (PARTITION BY genre ORDER BY year) AS diff FROM h
), m0 AS (
    SELECT genre, count(*) AS n, CAST(arg_min(n_films, year) AS DOUBLE) AS c1, CAST(arg_max(n_films, year) AS DOUBLE) AS cn,
           max(year) AS last_year
    FROM h GROUP BY genre
), m AS (
    SELECT m0.*, CASE WHEN n >= 2 THEN (cn - c1) / (n - 1) END AS drift FROM m0
), s AS (
    SELECT m.genre, sqrt(avg((d.diff - m.drift) * (d.diff - m.drift))) AS sigma
    FROM d JOIN m ON d.genre = m.genre WHERE d.diff IS NOT NULL GROUP BY m.genre
), f AS (
    SELECT m.genre, CAST(m.last_year + k AS INTEGER) AS year,
           CASE WHEN n >= 2 THEN cn + k * drift ELSE cn END AS value,
           CASE WHEN n >= 2 THEN 1.959964 * s.sigma * sqrt(k) ELSE 0 END AS spread
    FROM m LEFT JOIN s ON s.genre = m.genre, range(1, 11) AS g(k)
)
SELECT genre, CAST(year AS INTEGER) AS year, 'history' AS kind, CAST(n_films AS DOUBLE) AS value,
       CAST(NULL AS DOUBLE) AS lower, CAST(NULL AS DOUBLE) AS upper FROM h
UNION ALL
SELECT genre, CAST(last_year AS INTEGER), 'anchor', cn, cn, cn FROM m
UNION ALL
SELECT genre, year, 'forecast', value, value - spread, value + spread FROM f
