SELECT term_id, count(*) AS df FROM matrix_entries WHERE tf <> 0 GROUP BY term_id
