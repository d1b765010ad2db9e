SELECT category, count(DISTINCT (dump_file, end_offset)) AS records, count(*) AS occurrences
FROM (SELECT dump_file, end_offset, unnest(categories) AS category FROM pages) GROUP BY category
