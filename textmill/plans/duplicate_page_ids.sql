SELECT doc_id, count(*) AS records, count(DISTINCT record) AS distinct_texts, max(timestamp) AS newest_timestamp
FROM pages WHERE doc_id IS NOT NULL GROUP BY doc_id HAVING count(*) >= 2
