SELECT CASE WHEN try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
            THEN make_date(CAST(substring(timestamp, 1, 4) AS INTEGER), CAST(substring(timestamp, 6, 2) AS INTEGER), 1) END AS month,
       count(*) AS records, count(DISTINCT doc_id) AS distinct_pages
FROM pages GROUP BY 1
