SELECT author, count(*) AS records, count(DISTINCT doc_id) AS distinct_pages FROM pages GROUP BY author
