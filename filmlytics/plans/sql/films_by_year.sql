-- Films per digit-only year, one NULL row for the rest.
WITH eff AS (
    SELECT * FROM films QUALIFY row_number() OVER (PARTITION BY data.filmId ORDER BY _id) = 1
)
SELECT CASE WHEN regexp_full_match(data.year, '[0-9]+') THEN TRY_CAST(data.year AS INTEGER) END AS year, count(*) AS n_films
FROM eff GROUP BY 1
