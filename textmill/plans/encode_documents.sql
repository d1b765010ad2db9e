SELECT dump_file, end_offset, doc_id, term_ids FROM encoded
