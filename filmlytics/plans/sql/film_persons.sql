-- Per film, the ordered cast-and-crew array from its latest final (ok or 404) staff list.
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
    WHERE kind = 'staff' AND outcome IN ('ok', 'not_found') AND film_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY fetched_at DESC, response_id DESC) = 1
), parsed AS (
    SELECT film_id, outcome,
           CASE WHEN outcome = 'ok' THEN TRY_CAST(body AS JSON) END AS j
    FROM latest
)
SELECT film_id,
       CASE WHEN outcome = 'ok' THEN
           list_transform(
               from_json(j, '[{"staffId": "BIGINT", "nameRu": "VARCHAR", "nameEn": "VARCHAR", "description": "VARCHAR", "professionText": "VARCHAR", "professionKey": "VARCHAR"}]'),
               lambda s, i: {'filmId': film_id, 'personId': s.staffId, 'nameRu': s.nameRu, 'nameEn': s.nameEn,
                             'description': s.description, 'professionText': s.professionText,
                             'professionKey': s.professionKey, 'number': CAST(i AS INTEGER)})
       ELSE [] END AS persons
FROM parsed
