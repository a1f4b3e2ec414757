-- Stored films with rating and votes before and after their newest good arrival replaced them.
WITH eff AS (
    SELECT * FROM films QUALIFY row_number() OVER (PARTITION BY data.filmId ORDER BY _id) = 1
), good AS (
    SELECT arrival_id, payload, TRY_CAST(json_extract_string(payload, '$.data.filmId') AS BIGINT) AS film_id
    FROM film_arrivals
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT'
                   AND json_type(payload, '$.data.filmId') IN ('BIGINT', 'UBIGINT')
                   AND TRY_CAST(json_extract_string(payload, '$.data.filmId') AS BIGINT) IS NOT NULL ELSE false END
), newest AS (
    SELECT * FROM good QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY arrival_id DESC) = 1
)
SELECT data.filmId AS film_id, arrival_id, rating.rating AS old_rating,
       CASE WHEN arrival_id IS NULL THEN rating.rating
            ELSE TRY_CAST(json_extract_string(payload, '$.rating.rating') AS DOUBLE) END AS rating,
       rating.ratingVoteCount AS old_votes,
       CASE WHEN arrival_id IS NULL THEN rating.ratingVoteCount
            ELSE TRY_CAST(json_extract_string(payload, '$.rating.ratingVoteCount') AS INTEGER) END AS votes
FROM eff LEFT JOIN newest ON newest.film_id = data.filmId
