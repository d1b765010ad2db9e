SELECT dump_file, end_offset, doc_id, term_id, CAST(count(*) AS INTEGER) AS tf
FROM (SELECT dump_file, end_offset, doc_id, unnest(term_ids) AS term_id FROM encoded) GROUP BY ALL
