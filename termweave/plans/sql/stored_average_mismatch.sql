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
, line_counts AS (
    SELECT run, part, line_no, fields[1] AS term,
           CAST(regexp_replace(fields[2], '^\s+|\s+$', '', 'g') AS DOUBLE) AS stored,
           list_transform(list_filter(string_split(fields[3], ';'), lambda x: x <> ''),
                          lambda x: CASE WHEN contains(x, ':') AND regexp_full_match(regexp_extract(x, ':([^:]*)$', 1), '[+-]?[0-9]+')
                                    THEN TRY_CAST(regexp_extract(x, ':([^:]*)$', 1) AS BIGINT) END) AS ns
    FROM readable WHERE len(fields) >= 3
),
recomputed AS (
    SELECT run, part, line_no, term, stored,
           floor(CAST(CAST(list_sum(ns) AS FLOAT) / CAST(len(ns) AS FLOAT) AS DOUBLE) * 100 + 0.5) / 100 AS recomputed
    FROM line_counts
    WHERE len(ns) > 0 AND list_count(ns) = len(ns)
)
SELECT run, part, line_no, term, stored, recomputed FROM recomputed WHERE abs(stored - recomputed) > 0.005
