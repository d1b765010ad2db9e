SELECT dump_file, end_offset, CAST(c.pos - 1 AS INTEGER) AS pos, c.category
FROM pages, unnest(categories) WITH ORDINALITY AS c(category, pos)
