SELECT file_name, row_no, doc_id, coalesce(pairs, []) AS pairs FROM bag_files
