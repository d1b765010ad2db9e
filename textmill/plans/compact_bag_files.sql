SELECT d.doc_id, coalesce((SELECT flatten(list([m.term_id, m.tf] ORDER BY m.term_id)) FROM matrix_entries m WHERE m.doc_id = d.doc_id AND m.tf <> 0), []) AS pairs
FROM (SELECT DISTINCT doc_id FROM bag_files) d
