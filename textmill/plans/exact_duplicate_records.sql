SELECT min(doc_id) AS doc_id, count(*) AS copies, arg_min(dump_file, (dump_file, end_offset)) AS first_file,
       arg_min(end_offset, (dump_file, end_offset)) AS first_offset
FROM pages GROUP BY record HAVING count(*) >= 2
