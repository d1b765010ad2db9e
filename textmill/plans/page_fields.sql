SELECT dump_file, end_offset, doc_id, title, timestamp, author, record AS text, categories FROM pages
