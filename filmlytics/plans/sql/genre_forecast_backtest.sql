-- Drift fitted on years up to 2009, scored on 2010-2019 per genre.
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
), tr AS (
    SELECT * FROM h WHERE year <= 2009
), d AS (
    SELECT genre, n_films - lag(n_films) OVER (PARTITION BY genre ORDER BY year) AS diff FROM tr
), m0 AS (
    SELECT genre, count(*) AS n, CAST(arg_min(n_films, year) AS DOUBLE) AS c1, CAST(arg_max(n_films, year) AS DOUBLE) AS cn,
           max(year) AS last_year
    FROM tr GROUP BY genre HAVING count(*) >= 2
), m AS (
    SELECT m0.*, (cn - c1) / (n - 1) AS drift FROM m0
), s AS (
    SELECT m.genre, sqrt(avg((d.diff - m.drift) * (d.diff - m.drift))) AS sigma
    FROM d JOIN m ON d.genre = m.genre WHERE d.diff IS NOT NULL GROUP BY m.genre
), te AS (
    SELECT h.genre, h.n_films, m.n, m.cn + (h.year - m.last_year) * m.drift AS pred,
           1.959964 * s.sigma * sqrt(h.year - m.last_year) AS spread
    FROM h JOIN m ON h.genre = m.genre JOIN s ON s.genre = m.genre
    WHERE h.year >= 2010 AND h.year <= 2019
)
SELECT genre, CAST(any_value(n) AS BIGINT) AS n_train, count(*) AS n_test,
       avg(abs(pred - n_films)) AS mae, sqrt(avg((pred - n_films) * (pred - n_films))) AS rmse,
       avg(CASE WHEN n_films >= pred - spread AND n_films <= pred + spread THEN 1.0 ELSE 0.0 END) AS coverage
FROM te GROUP BY genre
