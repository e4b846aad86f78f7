-- Stored index lines: copies once, trailing tabs dropped, split on tab, validated.
WITH lines AS (SELECT DISTINCT run, part, line_no, line FROM index_lines),
split AS (
    SELECT run, part, line_no, line, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS fields FROM lines
),
validated AS (
    SELECT *,
           CASE WHEN len(fields) < 2 THEN 'fields'
                WHEN NOT coalesce(regexp_full_match(regexp_replace(fields[2], '^\s+|\s+$', '', 'g'),
                                                    '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'), false)
                THEN 'average' END AS reason
    FROM split
),
readable AS (
    SELECT * FROM validated WHERE run NOT IN (SELECT run FROM validated WHERE reason IS NOT NULL)
),
entries AS (
    SELECT run, part, line_no, term, e,
           CASE WHEN contains(e, ':') THEN regexp_extract(e, ':([^:]*)$', 1) END AS after
    FROM (SELECT run, part, line_no, fields[1] AS term, unnest(string_split(fields[3], ';')) AS e
          FROM split WHERE len(fields) >= 3)
    WHERE e <> ''
),
postings AS (
    SELECT run, part, line_no, term,
           CASE WHEN contains(e, ':') THEN regexp_extract(e, '^(.*):[^:]*$', 1) ELSE e END AS doc,
           CASE WHEN regexp_full_match(after, '[+-]?[0-9]+') THEN TRY_CAST(after AS BIGINT) END AS n
    FROM entries
)
, pairs AS (
    SELECT run, term, doc, count(*) AS entries, count(*) FILTER (WHERE n IS NULL) AS nulls,
           count(*) FILTER (WHERE n <= 0) AS non_positive
    FROM postings GROUP BY run, term, doc
)
SELECT run, term, doc, 'duplicate' AS problem FROM pairs WHERE entries > 1
UNION ALL SELECT run, term, doc, 'malformed' FROM pairs WHERE nulls > 0
UNION ALL SELECT run, term, doc, 'non_positive' FROM pairs WHERE non_positive > 0
