SELECT count(*) AS n_records FROM pages WHERE revisions > 1
