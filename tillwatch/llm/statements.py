"""Plain DuckDB SQL that states what some corpus queries return; the tests compare the two."""

_ASCII_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

SIMILARITY_GROUPS_SQL = rf"""
WITH RECURSIVE worded AS MATERIALIZED (
  SELECT row_number() OVER () AS row_no, doc_id,
         regexp_extract_all(translate(coalesce(text, ''), {_ASCII_LOWER}), '[^\x20\x09-\x0D]+') AS words
  FROM documents),
placed AS (
  SELECT row_no, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
  FROM worded),
shingled AS (
  SELECT DISTINCT row_no,
         concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text,
                   lead(word, 3) OVER text, lead(word, 4) OVER text) AS shingle
  FROM placed WINDOW text AS (PARTITION BY row_no ORDER BY place)
  QUALIFY place <= greatest(n_words - 4, 1)),
sets AS MATERIALIZED (
  SELECT row_no, doc_id, coalesce(list(shingle ORDER BY shingle) FILTER (shingle IS NOT NULL), []) AS shingles
  FROM worded LEFT JOIN shingled USING (row_no) GROUP BY row_no, doc_id),
postings AS (SELECT row_no, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
  SELECT a.row_no AS a, b.row_no AS b
  FROM postings a JOIN postings b USING (shingle)
  GROUP BY a.row_no, b.row_no, a.size, b.size
  HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reached(row_no, doc_id) AS (
  SELECT row_no, doc_id FROM sets
  UNION
  SELECT links.b, reached.doc_id FROM reached JOIN links ON links.a = reached.row_no)
SELECT doc_id, len(shingles) AS n_shingles, component_id,
       CASE WHEN len(shingles) = 0 THEN 1 ELSE count(*) OVER (PARTITION BY shingles) END AS n_copies
FROM sets JOIN (SELECT row_no, min(doc_id) AS component_id FROM reached GROUP BY row_no) USING (row_no)
"""

LINES_KEPT_SQL = rf"""
WITH split AS MATERIALIZED (
  SELECT row_number() OVER () AS row_no, doc_id, string_split(coalesce(text, ''), chr(10)) AS parts
  FROM documents),
lines AS (
  SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_ASCII_LOWER}) AS key
  FROM (SELECT row_no, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM split)),
frequent AS (
  SELECT key, max(doc_id) AS keeper FROM lines WHERE length(key) >= 20
  GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
judged AS (
  SELECT lines.*, keeper IS NOT NULL AND keeper IS DISTINCT FROM doc_id AS dropped
  FROM lines LEFT JOIN frequent USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""
