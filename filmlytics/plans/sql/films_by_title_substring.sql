-- Films whose Russian title contains 'ка', case-sensitive.
WITH eff AS (
    SELECT * FROM films QUALIFY row_number() OVER (PARTITION BY data.filmId ORDER BY _id) = 1
)
SELECT data.filmId AS film_id, data.nameRu AS name FROM eff WHERE contains(data.nameRu, 'ка')
