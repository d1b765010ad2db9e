SELECT file_name, row_no, doc_id, coalesce(term_ids, []) AS term_ids FROM encoded_files
