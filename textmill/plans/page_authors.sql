SELECT dump_file, end_offset, author FROM pages
