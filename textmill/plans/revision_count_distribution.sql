SELECT revisions, count(*) AS records FROM pages GROUP BY revisions
