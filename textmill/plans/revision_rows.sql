, rev_parts AS (
  SELECT p.dump_file, p.end_offset, p.doc_id, u.part, u.i
  FROM pages p, unnest(string_split(p.record, '<revision>')) WITH ORDINALITY AS u(part, i)),
blocks AS (
  SELECT dump_file, end_offset, doc_id, i, '<revision>' || substring(part, 1, instr(part, '</revision>') + 10) AS block
  FROM rev_parts WHERE i > 1 AND instr(part, '</revision>') > 0)
SELECT dump_file, end_offset,
       CAST(row_number() OVER (PARTITION BY dump_file, end_offset ORDER BY i) - 1 AS INTEGER) AS rev_pos,
       doc_id,
       TRY_CAST(NULLIF(regexp_extract(block, '<id>(\d+)</id>', 1), '') AS BIGINT) AS rev_id,
       regexp_extract(block, '<timestamp>(.+?)</timestamp>', 1) AS timestamp,
       regexp_extract(block, '<username>(.+?)</username>', 1) AS author
FROM blocks
