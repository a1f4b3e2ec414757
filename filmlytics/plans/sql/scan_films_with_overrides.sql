-- Film lines of the dump text with data.filmId and the three grosses as 64-bit integers.
WITH l AS (
    SELECT file, line_no, CASE WHEN ends_with(line, ',') THEN left(line, length(line) - 1) ELSE line END AS t
    FROM dump_lines WHERE line <> '[' AND line <> ']'
), k AS (
    SELECT * FROM l
    WHERE CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' AND json_keys(t) <> ['count']
                   AND json_type(t, '$.data.filmId') IN ('BIGINT', 'UBIGINT')
                   AND TRY_CAST(json_extract_string(t, '$.data.filmId') AS BIGINT) IS NOT NULL ELSE false END
)
SELECT file, line_no, TRY_CAST(json_extract_string(t, '$.data.filmId') AS BIGINT) AS film_id,
       TRY_CAST(json_extract_string(t, '$.budget.grossWorld') AS BIGINT) AS grossWorld,
       TRY_CAST(json_extract_string(t, '$.budget.grossRu') AS BIGINT) AS grossRu,
       TRY_CAST(json_extract_string(t, '$.budget.grossUsa') AS BIGINT) AS grossUsa
FROM k
