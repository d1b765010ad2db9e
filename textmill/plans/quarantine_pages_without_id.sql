SELECT dump_file, end_offset, title, record FROM pages WHERE doc_id IS NULL
