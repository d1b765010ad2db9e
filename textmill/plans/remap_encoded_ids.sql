, mapping AS (SELECT o.term_id AS old_id, n.term_id AS new_id FROM valid o JOIN dictionary n ON o.term = n.term)
SELECT e.file_name, e.row_no, e.doc_id,
       CASE WHEN e.term_ids IS NULL THEN NULL ELSE coalesce((
         SELECT list(m.new_id ORDER BY u.pos) FROM unnest(e.term_ids) WITH ORDINALITY AS u(old_id, pos) JOIN mapping m ON m.old_id = u.old_id), []) END AS term_ids
FROM encoded_files e
