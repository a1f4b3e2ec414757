-- Per film, review counts and positive share from its latest final (ok or 404) reviews page.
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
    SELECT film_id, outcome, body FROM c
    WHERE kind = 'reviews' AND outcome IN ('ok', 'not_found') AND film_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY fetched_at DESC, response_id DESC) = 1
), lists AS (
    SELECT film_id, outcome,
           regexp_extract(body, '(?s)<(?i:ul)\b[^>]*?\sclass\s*=\s*(?:"resp_type"|''resp_type'')[^>]*>(.*?)</(?i:ul)\s*>', 1) AS ul
    FROM latest
), items AS (
    SELECT film_id, outcome, ul,
           list_transform(regexp_split_to_array(ul, '(?i)<li\b'), lambda piece: split_part(piece, '</li', 1)) AS pieces
    FROM lists
), cells AS (
    SELECT film_id, outcome,
           list_transform(['all', 'pos', 'neg', 'neut', 'perc'], lambda cls:
               list_filter(
                   list_transform(
                       list_filter(pieces[2:], lambda p: regexp_matches(p, '^[^>]*?\sclass\s*=\s*(?:"' || cls || '"|''' || cls || ''')[^>]*>')),
                       lambda p: CASE WHEN regexp_matches(p, '(?s)<(?i:b)\b[^>]*>.*?</(?i:b)\s*>')
                                      THEN regexp_extract(p, '(?s)<(?i:b)\b[^>]*>(.*?)</(?i:b)\s*>', 1) END),
                   lambda t: t IS NOT NULL)[-1]) AS v
    FROM items
)
SELECT film_id,
       CASE WHEN outcome = 'ok' THEN coalesce(TRY_CAST(trim(v[1]) AS INTEGER), 0) ELSE 0 END AS reviewAllCount,
       CASE WHEN outcome = 'ok' THEN coalesce(TRY_CAST(trim(v[2]) AS INTEGER), 0) ELSE 0 END AS reviewPositiveCount,
       CASE WHEN outcome = 'ok' THEN coalesce(TRY_CAST(trim(v[3]) AS INTEGER), 0) ELSE 0 END AS reviewNegativeCount,
       CASE WHEN outcome = 'ok' THEN coalesce(TRY_CAST(trim(v[4]) AS INTEGER), 0) ELSE 0 END AS reviewNeutralCount,
       CASE WHEN outcome = 'ok' THEN coalesce(v[5], '') ELSE '' END AS reviewAllPositiveRatio
FROM cells
