SELECT dump_file, end_offset, CAST(pos - 1 AS INTEGER) AS pos, term FROM token_rows
