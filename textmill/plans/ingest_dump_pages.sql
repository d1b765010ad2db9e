SELECT dump_file, end_offset, doc_id, title, timestamp, author, categories, revisions, record AS text FROM pages WHERE doc_id IS NOT NULL
