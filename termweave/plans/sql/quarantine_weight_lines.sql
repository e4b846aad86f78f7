-- Stored intermediate lines: copies once, trailing tabs dropped, split on tab, validated.
WITH lines AS (SELECT DISTINCT run, part, line_no, line FROM weight_lines),
split AS (
    SELECT run, part, line_no, line, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS fields FROM lines
),
validated AS (
    SELECT *, len(fields) AS n_fields,
           CASE WHEN len(fields) <> 4 THEN 'fields'
                WHEN NOT regexp_full_match(fields[3], '[+-]?[0-9]+') OR TRY_CAST(fields[3] AS BIGINT) IS NULL THEN 'count'
                WHEN NOT regexp_full_match(fields[4], '[+-]?(NaN|Infinity|[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)') THEN 'idf'
           END AS reason
    FROM split
),
readable AS (
    SELECT * FROM validated WHERE run NOT IN (SELECT run FROM validated WHERE reason IS NOT NULL)
),
weights AS (
    SELECT run, fields[1] AS doc, fields[2] AS term, CAST(fields[3] AS BIGINT) AS n, CAST(fields[4] AS DOUBLE) AS idf
    FROM readable
)
SELECT run, part, line_no, line, CAST(n_fields AS INTEGER) AS fields, reason FROM validated WHERE reason IS NOT NULL
