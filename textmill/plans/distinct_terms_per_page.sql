SELECT DISTINCT dump_file, end_offset, term FROM token_rows
