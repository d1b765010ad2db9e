SELECT dump_file, end_offset, doc_id FROM pages
