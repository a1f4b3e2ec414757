-- Film links of each page's latest ok listing, with positions and the page count.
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
)
SELECT page, position, film_id, pages_count FROM entries
