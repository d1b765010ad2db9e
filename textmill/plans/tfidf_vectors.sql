, counts AS (SELECT doc_id, term_id, tf FROM matrix_entries WHERE term_id >= 0 AND term_id < (SELECT v FROM vsize) AND tf >= 1),
freq AS (SELECT term_id, count(*) AS df FROM counts GROUP BY term_id)
SELECT c.doc_id, c.term_id, c.tf, c.tf * ln((SELECT count(DISTINCT doc_id) FROM bag_files) / f.df) AS weight
FROM counts c JOIN freq f USING (term_id)
