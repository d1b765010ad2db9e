SELECT dump_file, end_offset, tokens FROM pages
