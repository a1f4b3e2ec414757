-- Joint films of every director and actor, and the films' mean rating.
WITH eff AS (
    SELECT * FROM films QUALIFY row_number() OVER (PARTITION BY data.filmId ORDER BY _id) = 1
), credits AS (
    SELECT DISTINCT _id, nullif(rating.rating, 0) AS rating, t.p.personId AS person, t.p.professionKey AS job
    FROM eff, unnest(eff.persons) AS t(p)
    WHERE t.p.personId IS NOT NULL
)
SELECT d.person AS director_id, a.person AS actor_id, count(*) AS n_films, avg(d.rating) AS avg_rating
FROM credits d JOIN credits a ON a._id = d._id AND a.person <> d.person
WHERE d.job = 'DIRECTOR' AND a.job = 'ACTOR'
GROUP BY 1, 2
