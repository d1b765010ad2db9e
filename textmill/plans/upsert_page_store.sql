, candidates AS (
  SELECT doc_id, title, timestamp, author, text, categories, 'store' AS source, 1 AS prio, NULL::VARCHAR AS dump_file, NULL::BIGINT AS end_offset FROM page_store
  UNION ALL
  SELECT doc_id, title, timestamp, author, record AS text, categories, 'dump' AS source, 0 AS prio, dump_file, end_offset FROM pages WHERE doc_id IS NOT NULL)
SELECT doc_id, title, timestamp, author, text, categories, source FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY timestamp DESC, prio DESC, dump_file DESC, end_offset DESC) AS rn FROM candidates)
WHERE rn = 1
