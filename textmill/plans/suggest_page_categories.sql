, newest AS (
  SELECT doc_id, arg_max(tokens, (timestamp, dump_file, end_offset)) AS tokens, arg_max(categories, (timestamp, dump_file, end_offset)) AS categories
  FROM pages WHERE doc_id IS NOT NULL GROUP BY doc_id),
named AS (
  SELECT doc_id, tokens, list_filter(list_distinct(list_transform(categories, lambda c: trim(string_split(c, '|')[1], ' '))), lambda c: c <> '') AS names
  FROM newest),
taught AS (SELECT * FROM named WHERE len(names) > 0),
token_counts AS (SELECT category, term, count(*) AS n FROM (SELECT category, unnest(tokens) AS term FROM (SELECT unnest(names) AS category, tokens FROM taught)) GROUP BY ALL),
vocabulary AS (SELECT DISTINCT term FROM token_counts),
classes AS (
  SELECT c.category, c.n, coalesce(t.total, 0) AS total FROM (SELECT category, count(*) AS n FROM (SELECT unnest(names) AS category FROM taught) GROUP BY category) c
  LEFT JOIN (SELECT category, sum(n) AS total FROM token_counts GROUP BY category) t USING (category)),
asked AS (
  SELECT doc_id, term, count(*) AS n FROM (SELECT doc_id, unnest(tokens) AS term FROM named WHERE len(names) = 0) WHERE term IN (FROM vocabulary) GROUP BY ALL),
shared AS (
  SELECT a.doc_id, t.category, sum(a.n * ln(t.n + 1)) AS gain FROM asked a JOIN token_counts t USING (term) GROUP BY ALL),
scores AS (
  SELECT d.doc_id, c.category,
         ln(c.n / (SELECT count(*) FROM taught)) + coalesce(s.gain, 0) - coalesce(l.n, 0) * ln(c.total + (SELECT count(*) FROM vocabulary)) AS score
  FROM (SELECT doc_id FROM named WHERE len(names) = 0) d CROSS JOIN classes c
  LEFT JOIN shared s ON s.doc_id = d.doc_id AND s.category = c.category
  LEFT JOIN (SELECT doc_id, sum(n) AS n FROM asked GROUP BY doc_id) l ON l.doc_id = d.doc_id),
tops AS (SELECT doc_id, max(score) AS top FROM scores GROUP BY doc_id)
SELECT doc_id, min(category) AS category, arg_min(score, category) AS score
FROM scores JOIN tops USING (doc_id) WHERE score >= top - 1e-9 * abs(top) GROUP BY doc_id
