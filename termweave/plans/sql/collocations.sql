-- Shared steps: document entries, their distinct lines and tokens.
WITH entries AS (
    SELECT file_id, name AS doc, path, modified_at, ingested_at
    FROM corpus_files
    WHERE NOT is_dir AND NOT starts_with(name, '.') AND NOT starts_with(name, '_')
),
raw_lines AS (SELECT DISTINCT file_id, line_no, text FROM corpus_lines),
doc_lines AS (
    SELECT e.doc, l.file_id, l.line_no,
           CASE WHEN l.line_no = 1 AND starts_with(l.text, chr(65279)) THEN substr(l.text, 2) ELSE l.text END AS text
    FROM raw_lines l JOIN entries e USING (file_id)
),
token_lists AS (
    SELECT doc, file_id, line_no, regexp_extract_all(text, '[^ \t\n\r\f]+') AS toks FROM doc_lines
),
tokens AS (
    SELECT doc, file_id, line_no, generate_subscripts(toks, 1) AS pos, unnest(toks) AS term FROM token_lists
),
placed AS (
    SELECT doc, file_id, term, row_number() OVER (PARTITION BY file_id ORDER BY line_no, pos) AS place FROM tokens
),
pairs AS (
    SELECT a.term AS first, b.term AS second, count(*) AS n
    FROM placed a JOIN placed b ON a.file_id = b.file_id AND a.place + 1 = b.place GROUP BY ALL
),
sums AS (
    SELECT first, second, CAST(n AS DOUBLE) AS n, CAST(sum(n) OVER () AS DOUBLE) AS t,
           CAST(sum(n) OVER (PARTITION BY first) AS DOUBLE) AS a, CAST(sum(n) OVER (PARTITION BY second) AS DOUBLE) AS b
    FROM pairs
),
rated AS (
    SELECT first, second, CAST(n AS BIGINT) AS n, a * b / t AS expected,
           2 * (n * ln(n / (a * b / t))
                + CASE WHEN a > n THEN (a - n) * ln((a - n) / (a * (t - b) / t)) ELSE 0 END
                + CASE WHEN b > n THEN (b - n) * ln((b - n) / ((t - a) * b / t)) ELSE 0 END
                + CASE WHEN t - a - b + n > 0 THEN (t - a - b + n) * ln((t - a - b + n) / ((t - a) * (t - b) / t)) ELSE 0 END
           ) AS g2
    FROM sums
)
SELECT first, second, n, expected, g2 FROM rated WHERE n >= 5 AND n > expected AND g2 >= 3.84
