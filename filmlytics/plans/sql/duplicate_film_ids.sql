-- Film ids stored more than once, and whether the copies differ outside _id.
SELECT data.filmId AS film_id, count(*) AS n_copies, min(_id) AS first_id, max(_id) AS last_id,
       count(DISTINCT {'data': data, 'rating': rating, 'budget': budget, 'review': review, 'persons': persons}) > 1 AS differs
FROM films GROUP BY data.filmId HAVING count(*) >= 2
