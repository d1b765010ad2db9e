SELECT category, CAST(rank AS INTEGER) AS rank, term, df FROM (
  SELECT category, term, df, row_number() OVER (PARTITION BY category ORDER BY df DESC, term) AS rank FROM (
    SELECT category, term, count(*) AS df FROM (
      SELECT DISTINCT p.dump_file, p.end_offset, c.category, t.term
      FROM pages p, unnest(p.categories) AS c(category), unnest(p.tokens) AS t(term)) GROUP BY category, term))
WHERE rank <= 10
