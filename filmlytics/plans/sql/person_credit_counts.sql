-- Per person: distinct films, credits and sorted distinct professions.
WITH eff AS (
    SELECT * FROM films QUALIFY row_number() OVER (PARTITION BY data.filmId ORDER BY _id) = 1
), c AS (
    SELECT data.filmId AS film_id, t.p.personId AS person_id, t.p.professionKey AS profession
    FROM eff, unnest(eff.persons) AS t(p)
    WHERE t.p.personId IS NOT NULL
)
SELECT person_id, count(DISTINCT film_id) AS n_films, count(*) AS n_credits,
       list_sort(list_distinct(list(profession))) AS professions
FROM c GROUP BY person_id
