SELECT e.dump_file, e.end_offset, e.doc_id,
       coalesce((SELECT flatten(list([t.term_id, t.tf] ORDER BY t.term_id)) FROM
         (SELECT term_id, CAST(count(*) AS INTEGER) AS tf FROM unnest(e.term_ids) AS u(term_id) GROUP BY term_id) t), []) AS bag
FROM encoded e
