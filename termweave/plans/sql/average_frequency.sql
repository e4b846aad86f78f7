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
counts AS (SELECT term, doc, count(*) AS n FROM tokens GROUP BY term, doc),
stats AS (SELECT term, CAST(sum(n) AS BIGINT) AS cf, count(*) AS df FROM counts GROUP BY term),
size AS (SELECT count(DISTINCT doc) AS n_docs FROM entries),
lengths AS (SELECT doc, CAST(sum(n) AS BIGINT) AS doc_len FROM counts GROUP BY doc),
idfs AS (SELECT term, df, log10(CAST(n_docs AS DOUBLE) / (df + 1)) AS idf FROM stats, size),
averages AS (
    SELECT term, floor(CAST(CAST(cf AS FLOAT) / CAST(df AS FLOAT) AS DOUBLE) * 100 + 0.5) / 100 AS avg_freq
    FROM stats
),
scores AS (
    SELECT c.doc, c.term, (CAST(c.n AS DOUBLE) / l.doc_len) * i.idf AS tfidf
    FROM counts c JOIN lengths l USING (doc) JOIN idfs i USING (term)
)
SELECT term, avg_freq FROM averages
