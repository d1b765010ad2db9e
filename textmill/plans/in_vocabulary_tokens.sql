SELECT p.dump_file, p.end_offset,
       coalesce((SELECT list(r.term ORDER BY r.pos) FROM token_rows r JOIN dictionary d ON r.term = d.term
                 WHERE r.dump_file = p.dump_file AND r.end_offset = p.end_offset), []) AS tokens
FROM pages p
