-- One row per film id: the first loaded _id and the number of stored copies.
SELECT data.filmId AS film_id, min(_id) AS _id, count(*) AS n_copies FROM films GROUP BY data.filmId
