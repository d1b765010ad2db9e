, newest AS (
  SELECT doc_id, arg_max(tokens, (timestamp, dump_file, end_offset)) AS tokens FROM pages WHERE doc_id IS NOT NULL GROUP BY doc_id),
fresh AS (
  SELECT p.doc_id, v.term_id, CAST(count(*) AS INTEGER) AS tf
  FROM (SELECT doc_id, unnest(tokens) AS term FROM newest) p JOIN valid v USING (term) GROUP BY ALL),
stored AS (SELECT doc_id, term_id, tf FROM matrix_entries WHERE tf <> 0)
SELECT doc_id, coalesce((SELECT flatten(list([term_id, tf] ORDER BY term_id)) FROM fresh f WHERE f.doc_id = n.doc_id), []) AS pairs, 'dump' AS source FROM newest n
UNION ALL
SELECT doc_id, coalesce((SELECT flatten(list([term_id, tf] ORDER BY term_id)) FROM stored s WHERE s.doc_id = d.doc_id), []), 'stored'
FROM (SELECT DISTINCT doc_id FROM bag_files) d WHERE doc_id NOT IN (SELECT doc_id FROM newest)
