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
asked AS (SELECT lookup_id, regexp_extract_all(query, '[^ \t\n\r\f]+') AS phrase FROM lookups),
phrases AS (SELECT DISTINCT phrase FROM asked WHERE len(phrase) > 0),
words AS (SELECT phrase, generate_subscripts(phrase, 1) AS i, unnest(phrase) AS term FROM phrases),
hits AS (
    SELECT w.phrase, p.doc, p.file_id, p.place - w.i AS start FROM words w JOIN placed p USING (term)
    GROUP BY ALL HAVING count(*) = len(w.phrase)
)
SELECT a.lookup_id, h.doc, count(*) AS hits FROM asked a JOIN hits h USING (phrase) GROUP BY a.lookup_id, h.doc
