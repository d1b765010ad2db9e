SELECT e.file_name, e.row_no, e.doc_id, e.term_ids IS NULL AS is_null,
  CAST(CASE WHEN e.term_ids IS NULL THEN 0 ELSE len(list_filter(e.term_ids, lambda x: x < 0 OR x >= v)) END AS BIGINT) AS bad_ids,
  c.n > 1 AS repeated_doc
FROM encoded_files e CROSS JOIN vsize JOIN (SELECT doc_id, count(*) AS n FROM encoded_files GROUP BY doc_id) c USING (doc_id)
WHERE e.term_ids IS NULL OR c.n > 1 OR len(list_filter(e.term_ids, lambda x: x < 0 OR x >= v)) > 0
