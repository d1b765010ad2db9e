SELECT doc_id, arg_max(dump_file, (timestamp, dump_file, end_offset)) AS dump_file,
       arg_max(end_offset, (timestamp, dump_file, end_offset)) AS end_offset, max(timestamp) AS timestamp,
       arg_max(title, (timestamp, dump_file, end_offset)) AS title, arg_max(author, (timestamp, dump_file, end_offset)) AS author
FROM pages WHERE doc_id IS NOT NULL GROUP BY doc_id
