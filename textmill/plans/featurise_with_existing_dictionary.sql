, enc_old AS (
  SELECT p.dump_file, p.end_offset, p.doc_id,
         coalesce((SELECT list(v.term_id ORDER BY r.pos) FROM token_rows r JOIN valid v ON r.term = v.term
                   WHERE r.dump_file = p.dump_file AND r.end_offset = p.end_offset), []) AS term_ids
  FROM pages p WHERE p.doc_id IS NOT NULL)
SELECT e.dump_file, e.end_offset, e.doc_id, e.term_ids,
       coalesce((SELECT flatten(list([t.term_id, t.tf] ORDER BY t.term_id)) FROM
         (SELECT term_id, CAST(count(*) AS INTEGER) AS tf FROM unnest(e.term_ids) AS u(term_id) GROUP BY term_id) t), []) AS bag
FROM enc_old e
