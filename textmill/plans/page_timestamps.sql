SELECT dump_file, end_offset, timestamp FROM pages
