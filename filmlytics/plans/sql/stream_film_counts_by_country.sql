-- Country elements of each film's first good arrival (verbatim redeliveries once).
WITH a AS (
    SELECT * FROM film_arrivals QUALIFY row_number() OVER (PARTITION BY arrival_id ORDER BY batch_id) = 1
), g AS (
    SELECT arrival_id, payload FROM a
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT'
                   AND json_type(payload, '$.data.filmId') IN ('BIGINT', 'UBIGINT')
                   AND TRY_CAST(json_extract_string(payload, '$.data.filmId') AS BIGINT) IS NOT NULL ELSE false END
), f AS (
    SELECT TRY_CAST(json_extract_string(payload, '$.data.filmId') AS BIGINT) AS film_id, payload FROM g
    QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY arrival_id) = 1
), c AS (
    SELECT unnest(from_json(json_extract(payload, '$.data.countries'), '[{"country": "VARCHAR"}]')) AS e FROM f
)
SELECT e.country AS country, count(*) AS n_films FROM c WHERE e.country IS NOT NULL GROUP BY 1
