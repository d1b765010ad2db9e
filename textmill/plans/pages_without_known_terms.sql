SELECT e.dump_file, e.end_offset, e.doc_id, CAST(len(p.tokens) AS BIGINT) AS tokens
FROM encoded e JOIN pages p USING (dump_file, end_offset) WHERE len(e.term_ids) = 0
