-- One row per response with its outcome and, for site errors, the error title text.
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
)
SELECT response_id, kind, outcome,
       CASE WHEN outcome = 'site_error'
            THEN regexp_extract(body, '(?s)<(?i:h1)\b[^>]*?\sclass\s*=\s*(?:"error-message__title"|''error-message__title'')[^>]*>(.*?)</(?i:h1)\s*>', 1) END AS message
FROM c
