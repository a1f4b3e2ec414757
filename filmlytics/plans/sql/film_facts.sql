-- A flat, typed row per film with missing markers as NULL.
WITH eff AS (
    SELECT * FROM films QUALIFY row_number() OVER (PARTITION BY data.filmId ORDER BY _id) = 1
)
SELECT data.filmId AS film_id, _id, data.nameRu AS name,
       CASE WHEN regexp_full_match(data.year, '[0-9]+') THEN TRY_CAST(data.year AS INTEGER) END AS year,
       list_filter(list_transform(data.countries, lambda c: c.country), lambda x: x IS NOT NULL) AS countries,
       list_filter(list_transform(data.genres, lambda g: g.genre), lambda x: x IS NOT NULL) AS genres,
       data.ratingAgeLimits AS age_limit,
       CASE WHEN rating.rating <> 0 THEN rating.rating END AS rating,
       CASE WHEN rating.ratingImdb <> 0 THEN rating.ratingImdb END AS imdb,
       CASE WHEN length(rating.ratingFilmCritics) > 0
            THEN TRY_CAST(left(rating.ratingFilmCritics, length(rating.ratingFilmCritics) - 1) AS DOUBLE) END AS critics_pct,
       CASE WHEN length(review.reviewAllPositiveRatio) > 0
            THEN TRY_CAST(left(review.reviewAllPositiveRatio, length(review.reviewAllPositiveRatio) - 1) AS DOUBLE) END AS positive_pct,
       CASE regexp_replace(budget.budget, '[0-9 ]', '', 'g')
            WHEN '' THEN 'USD' WHEN '$' THEN 'USD' WHEN '€' THEN 'EUR' WHEN '¥' THEN 'JPY'
            WHEN '£' THEN 'GBP' WHEN 'руб.' THEN 'RUB' ELSE regexp_replace(budget.budget, '[0-9 ]', '', 'g') END AS currency,
       TRY_CAST(regexp_replace(budget.budget, '[^0-9]', '', 'g') AS DOUBLE) AS amount,
       CASE WHEN coalesce(budget.grossWorld, budget.grossRu, budget.grossUsa) IS NOT NULL
            THEN CAST(coalesce(budget.grossWorld, 0) + coalesce(budget.grossRu, 0) + coalesce(budget.grossUsa, 0) AS BIGINT) END AS gross_total,
       CAST(coalesce(len(persons), 0) AS INTEGER) AS n_persons
FROM eff
