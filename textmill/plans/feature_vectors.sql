SELECT d.doc_id, (SELECT v FROM vsize) AS size,
  coalesce((SELECT list(term_id ORDER BY term_id) FROM matrix_entries m WHERE m.doc_id = d.doc_id AND m.term_id >= 0 AND m.term_id < (SELECT v FROM vsize) AND m.tf <> 0), []) AS indices,
  coalesce((SELECT list(CAST(tf AS DOUBLE) ORDER BY term_id) FROM matrix_entries m WHERE m.doc_id = d.doc_id AND m.term_id >= 0 AND m.term_id < (SELECT v FROM vsize) AND m.tf <> 0), []) AS "values"
FROM (SELECT DISTINCT doc_id FROM bag_files) d
