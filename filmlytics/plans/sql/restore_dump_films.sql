-- Films restored from the dump files that validate as ok; per id the first copy by file and line wins.
WITH l AS (
    SELECT file, line_no, line,
           CASE WHEN ends_with(line, ',') THEN left(line, length(line) - 1) ELSE line END AS body
    FROM dump_lines
), f AS (
    SELECT file, count(*) AS n_lines,
           max(line) FILTER (WHERE line_no = 1) AS l1,
           max(line) FILTER (WHERE line_no = 2) AS l2,
           arg_max(line, line_no) AS last_line,
           count(*) FILTER (WHERE line = ']') AS n_close,
           count(*) FILTER (WHERE line_no > 2) AS n_after,
           count(*) FILTER (WHERE line_no > 2 AND NOT CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                                  AND json_type(body, '$.data.filmId') IN ('BIGINT', 'UBIGINT')
                                  AND TRY_CAST(json_extract_string(body, '$.data.filmId') AS BIGINT) IS NOT NULL ELSE false END) AS n_bad
    FROM l GROUP BY file
), h AS (
    SELECT *, CASE WHEN ends_with(l2, ',') THEN left(l2, length(l2) - 1) ELSE l2 END AS hb FROM f
), v AS (
    SELECT *,
           CASE WHEN CASE WHEN json_valid(hb) THEN json_type(hb) = 'OBJECT' AND json_type(hb, '$.count') IN ('BIGINT', 'UBIGINT') ELSE false END
                THEN TRY_CAST(json_extract_string(hb, '$.count') AS BIGINT) END AS header_count,
           NOT ends_with(l2, ',') AS empty_dump
    FROM h
), checked AS (
SELECT file, n_lines, header_count,
       CAST(CASE WHEN l2 IS NOT NULL AND empty_dump THEN 0 ELSE greatest(n_after - 1, 0) END AS BIGINT) AS n_films,
       header_count = CAST(CASE WHEN l2 IS NOT NULL AND empty_dump THEN 0 ELSE greatest(n_after - 1, 0) END AS BIGINT) AS count_matches,
       CASE WHEN l1 IS NULL OR l1 <> '[' THEN 'bad_open'
            WHEN l2 IS NULL OR header_count IS NULL THEN 'bad_header'
            WHEN empty_dump THEN 'ok'
            WHEN NOT (last_line = ']' AND n_close = 1) THEN 'missing_close'
            WHEN n_bad - 1 > 0 THEN 'bad_line'
            ELSE 'ok' END AS status
FROM v
), films AS (
    SELECT l.file, l.line_no, l.body
    FROM l JOIN checked AS k ON k.file = l.file
    WHERE k.status = 'ok' AND l.line_no > 2 AND l.line_no <= 2 + k.n_films
), firsts AS (
    SELECT TRY_CAST(json_extract_string(body, '$.data.filmId') AS BIGINT) AS film_id,
           json_extract_string(body, '$.data.nameRu') AS name,
           json_extract_string(body, '$.data.year') AS year
    FROM films
    QUALIFY row_number() OVER (PARTITION BY TRY_CAST(json_extract_string(body, '$.data.filmId') AS BIGINT) ORDER BY file, line_no) = 1
)
SELECT film_id, name, year FROM firsts
