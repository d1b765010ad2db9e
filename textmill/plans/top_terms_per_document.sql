SELECT doc_id, CAST(rank AS INTEGER) AS rank, term_id, term, tf FROM (
  SELECT m.doc_id, m.term_id, v.term, m.tf, row_number() OVER (PARTITION BY m.doc_id ORDER BY m.tf DESC, m.term_id) AS rank
  FROM matrix_entries m JOIN valid v USING (term_id)) WHERE rank <= 5
