SELECT dump_file, end_offset, title FROM pages
