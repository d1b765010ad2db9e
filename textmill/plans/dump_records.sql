chunks AS (SELECT DISTINCT dump_file, chunk_no, content FROM dump_chunks),
files AS (SELECT dump_file, string_agg(content, '' ORDER BY chunk_no) AS txt FROM chunks GROUP BY dump_file),
parts AS (
  SELECT dump_file, unnest(string_split(txt, '<page>')) AS part, unnest(range(len(string_split(txt, '<page>')))) AS i
  FROM files),
located AS (
  SELECT dump_file, i, part, instr(part, '</page>') AS e,
         coalesce(sum(strlen(part)) OVER (PARTITION BY dump_file ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM parts),
records AS (
  SELECT dump_file, CAST(before + i * 6 + strlen(substring(part, 1, e + 6)) AS BIGINT) AS end_offset, '<page>' || substring(part, 1, e + 6) AS record
  FROM located WHERE i > 0 AND e > 0),
pages AS (
  SELECT dump_file, end_offset, record,
         TRY_CAST(NULLIF(regexp_extract(record, '<id>(\d+)</id>', 1), '') AS BIGINT) AS doc_id,
         regexp_extract(record, '<title>(.+?)</title>', 1) AS title,
         regexp_extract(record, '<timestamp>(.+?)</timestamp>', 1) AS timestamp,
         regexp_extract(record, '<username>(.+?)</username>', 1) AS author,
         regexp_extract_all(record, '\[\[Category\:(.+?)\]\]', 1) AS categories,
         CAST(len(string_split(record, '<revision>')) - 1 AS INTEGER) AS revisions,
         regexp_extract_all(lower(translate(regexp_replace(record, '</?[A-Za-z0-9]+>|\[\[:?Category:', ' ', 'g'), 'İΣ', 'iσ')), '{token_pattern}') AS tokens
  FROM records),
doc_freq AS (
  SELECT term, count(*) AS df FROM (SELECT dump_file, end_offset, unnest(list_distinct(tokens)) AS term FROM pages) GROUP BY term),
dictionary AS (
  SELECT CAST(row_number() OVER (ORDER BY df DESC, term) - 1 AS INTEGER) AS term_id, term, df FROM doc_freq WHERE df > 50),
token_rows AS (
  SELECT p.dump_file, p.end_offset, p.doc_id, t.term, t.pos
  FROM pages p, unnest(p.tokens) WITH ORDINALITY AS t(term, pos)),
encoded AS (
  SELECT p.dump_file, p.end_offset, p.doc_id,
         coalesce((SELECT list(d.term_id ORDER BY r.pos) FROM token_rows r JOIN dictionary d ON r.term = d.term
                   WHERE r.dump_file = p.dump_file AND r.end_offset = p.end_offset), []) AS term_ids
  FROM pages p WHERE p.doc_id IS NOT NULL)
