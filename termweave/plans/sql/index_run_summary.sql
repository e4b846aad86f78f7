-- Per stored run of either kind: parts, distinct lines, invalid lines, readable.
WITH ilines AS (SELECT DISTINCT run, part, line_no, line FROM index_lines),
isplit AS (SELECT run, part, line_no, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS fields FROM ilines),
ivalid AS (
    SELECT run, part,
           len(fields) >= 2 AND coalesce(regexp_full_match(regexp_replace(fields[2], '^\s+|\s+$', '', 'g'),
                                                           '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'), false) AS valid
    FROM isplit
),
wlines AS (SELECT DISTINCT run, part, line_no, line FROM weight_lines),
wsplit AS (SELECT run, part, line_no, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS fields FROM wlines),
wvalid AS (
    SELECT run, part,
           len(fields) = 4 AND regexp_full_match(fields[3], '[+-]?[0-9]+') AND TRY_CAST(fields[3] AS BIGINT) IS NOT NULL
           AND regexp_full_match(fields[4], '[+-]?(NaN|Infinity|[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)') AS valid
    FROM wsplit
),
summary AS (
    SELECT 'index' AS kind, run, count(DISTINCT part) AS parts, count(*) AS lines,
           count(*) FILTER (WHERE NOT valid) AS bad_lines FROM ivalid GROUP BY run
    UNION ALL
    SELECT 'weights', run, count(DISTINCT part), count(*), count(*) FILTER (WHERE NOT valid) FROM wvalid GROUP BY run
)
SELECT kind, run, parts, lines, bad_lines, bad_lines = 0 AS readable FROM summary
