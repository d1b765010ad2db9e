, last_enc AS (SELECT doc_id, arg_max(coalesce(term_ids, []), (file_name, row_no)) AS term_ids FROM encoded_files GROUP BY doc_id),
enc_counts AS (SELECT doc_id, term_id, count(*) AS n FROM (SELECT doc_id, unnest(term_ids) AS term_id FROM last_enc) WHERE term_id IS NOT NULL GROUP BY ALL),
bag_counts AS (SELECT doc_id, term_id, tf AS n FROM matrix_entries),
both_docs AS (SELECT doc_id FROM last_enc INTERSECT SELECT doc_id FROM last_bag),
diffs AS (
  SELECT coalesce(e.doc_id, b.doc_id) AS doc_id FROM enc_counts e FULL OUTER JOIN bag_counts b ON e.doc_id = b.doc_id AND e.term_id = b.term_id
  WHERE e.n IS DISTINCT FROM b.n)
SELECT d.doc_id, d.doc_id NOT IN (SELECT doc_id FROM diffs WHERE doc_id IS NOT NULL) AS matches,
       CAST(len(e.term_ids) AS BIGINT) AS encoded_tokens,
       CAST(coalesce((SELECT sum(n) FROM bag_counts b WHERE b.doc_id = d.doc_id), 0) AS BIGINT) AS bag_tokens
FROM both_docs d JOIN last_enc e USING (doc_id)
