-- Listing pages never read and missing parts of films that were only half fetched.
WITH r AS (
    SELECT * FROM responses QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY fetched_at) = 1
), c AS (
    SELECT *,
           CASE WHEN kind IN ('film', 'staff') THEN
                    CASE status WHEN 200 THEN 'ok' WHEN 401 THEN 'bad_key' WHEN 404 THEN 'not_found'
                                WHEN 429 THEN 'rate_limited' ELSE 'error' END
                WHEN kind IN ('listing', 'reviews') THEN
                    CASE WHEN status = 200 AND contains(body, 'captcha') THEN 'blocked'
                         WHEN status = 200 AND regexp_matches(body, '(?s)<(?i:h1)\b[^>]*?\sclass\s*=\s*(?:"error-message__title"|''error-message__title'')[^>]*>') THEN 'site_error'
                         WHEN status = 200 THEN 'ok'
                         WHEN status = 404 THEN 'not_found'
                         ELSE 'error' END
                ELSE 'error' END AS outcome
    FROM r
), latest AS (
    SELECT page, body FROM c WHERE kind = 'listing' AND outcome = 'ok'
    QUALIFY row_number() OVER (PARTITION BY page ORDER BY fetched_at DESC, response_id DESC) = 1
), tags AS (
    SELECT page, body,
           list_filter(regexp_extract_all(body, '(?i)<a\b[^>]*>'),
                       lambda t: regexp_matches(t, '\sclass\s*=\s*(?:"selection-film-item-meta__link"|''selection-film-item-meta__link'')')) AS tags
    FROM latest
), ids AS (
    SELECT page,
           list_filter(list_transform(tags, lambda t: TRY_CAST(list_filter(string_split(
                CASE WHEN regexp_matches(t, '\shref\s*=\s*"') THEN regexp_extract(t, '\shref\s*=\s*"([^"]*)"', 1)
                     ELSE regexp_extract(t, '\shref\s*=\s*''([^'']*)''', 1) END, '/'), lambda s: s <> '')[-1] AS BIGINT)),
                       lambda i: i IS NOT NULL) AS links,
           TRY_CAST(regexp_extract_all(body, '(?s)<(?i:a)\b[^>]*?\sclass\s*=\s*(?:"paginator__page-number"|''paginator__page-number'')[^>]*>(.*?)</(?i:a)\s*>', 1)[-1] AS INTEGER) AS pages_count
    FROM tags
), entries AS (
    SELECT page, CAST(generate_subscripts(links, 1) AS INTEGER) AS position, unnest(links) AS film_id, pages_count FROM ids
), firsts AS (
    SELECT film_id, arg_min(page, (page, position)) AS page, arg_min(position, (page, position)) AS position
    FROM entries GROUP BY film_id
), final AS (
    SELECT film_id, outcome FROM c WHERE kind = 'film' AND outcome IN ('ok', 'not_found') AND film_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY fetched_at DESC, response_id DESC) = 1
), parts AS (
    SELECT film_id FROM c WHERE kind IN ('reviews', 'staff') AND outcome IN ('ok', 'not_found') AND film_id IS NOT NULL
    GROUP BY film_id HAVING count(DISTINCT kind) = 2
), stored AS (
    SELECT DISTINCT data.filmId AS film_id FROM films
)
, audit AS (
    SELECT f.film_id, f.page, f.position,
           CASE WHEN s.film_id IS NOT NULL THEN 'already_present'
                WHEN f.film_id > 2000000 THEN 'id_too_large'
                WHEN fi.outcome = 'not_found' THEN 'not_found'
                WHEN fi.outcome = 'ok' AND p.film_id IS NOT NULL THEN 'loaded'
                ELSE 'failed' END AS outcome
    FROM firsts f LEFT JOIN stored s ON s.film_id = f.film_id LEFT JOIN final fi ON fi.film_id = f.film_id
         LEFT JOIN parts p ON p.film_id = f.film_id
), requests AS (
    SELECT 'listing' AS kind, unnest(generate_series(1, (SELECT max(pages_count) FROM entries)))::BIGINT AS target
    UNION ALL
    SELECT kind, film_id FROM audit, (VALUES ('film'), ('reviews'), ('staff')) k(kind) WHERE outcome = 'failed'
), tries AS (
    SELECT kind, CASE WHEN kind = 'listing' THEN page ELSE film_id END AS target, count(*) AS n_tries,
           bool_or(outcome IN ('ok', 'not_found')) AS settled,
           arg_max(outcome, (fetched_at, response_id)) AS last_outcome
    FROM c GROUP BY ALL
)
SELECT q.kind, q.target, coalesce(t.n_tries, 0) AS n_tries, t.last_outcome
FROM requests q LEFT JOIN tries t ON t.kind = q.kind AND t.target = q.target
WHERE NOT coalesce(t.settled, false)
