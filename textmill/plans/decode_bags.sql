SELECT m.doc_id, m.term_id, v.term, m.tf FROM matrix_entries m LEFT JOIN valid v USING (term_id)
