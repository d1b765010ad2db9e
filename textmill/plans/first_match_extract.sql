SELECT dump_file, end_offset, regexp_extract(record, '<ns>(\d+)</ns>', 1) AS value FROM records
