-- Arriving films not in the stored collection, each by its first good arrival.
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
)
SELECT film_id, json_extract_string(payload, '$.data.nameRu') AS name, json_extract_string(payload, '$.data.year') AS year
FROM f
WHERE film_id NOT IN (SELECT data.filmId FROM films WHERE data.filmId IS NOT NULL)
