SELECT count(DISTINCT doc_id) AS n_docs FROM bag_files
