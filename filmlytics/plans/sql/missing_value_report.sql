-- Per analysed field, films without a usable value.
WITH eff AS (
    SELECT * FROM films QUALIFY row_number() OVER (PARTITION BY data.filmId ORDER BY _id) = 1
)
SELECT 'year' AS field, count(*) FILTER (WHERE data.year IS NULL OR NOT regexp_full_match(data.year, '[0-9]+')) AS n_missing, count(*) AS n_films FROM eff
UNION ALL SELECT 'countries', count(*) FILTER (WHERE data.countries IS NULL OR len(data.countries) = 0), count(*) FROM eff
UNION ALL SELECT 'genres', count(*) FILTER (WHERE data.genres IS NULL OR len(data.genres) = 0), count(*) FROM eff
UNION ALL SELECT 'persons', count(*) FILTER (WHERE persons IS NULL OR len(persons) = 0), count(*) FROM eff
UNION ALL SELECT 'ratingAgeLimits', count(*) FILTER (WHERE data.ratingAgeLimits IS NULL), count(*) FROM eff
UNION ALL SELECT 'rating', count(*) FILTER (WHERE rating.rating IS NULL OR rating.rating = 0), count(*) FROM eff
UNION ALL SELECT 'ratingImdb', count(*) FILTER (WHERE rating.ratingImdb IS NULL OR rating.ratingImdb = 0), count(*) FROM eff
UNION ALL SELECT 'ratingFilmCritics', count(*) FILTER (WHERE rating.ratingFilmCritics IS NULL OR rating.ratingFilmCritics = ''), count(*) FROM eff
UNION ALL SELECT 'reviewAllPositiveRatio', count(*) FILTER (WHERE review.reviewAllPositiveRatio IS NULL OR review.reviewAllPositiveRatio = ''), count(*) FROM eff
UNION ALL SELECT 'budget', count(*) FILTER (WHERE budget.budget IS NULL), count(*) FROM eff
UNION ALL SELECT 'gross', count(*) FILTER (WHERE budget.grossWorld IS NULL AND budget.grossRu IS NULL AND budget.grossUsa IS NULL), count(*) FROM eff
