SELECT dump_file, end_offset, list_filter(regexp_extract_all(lower(translate(record, 'İΣ', 'iσ')), '[a-z]+'), lambda t: length(t) > 0) AS tokens FROM records
