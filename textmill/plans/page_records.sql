SELECT dump_file, end_offset, record FROM records
