body AS (SELECT line, CASE WHEN suffix(line, chr(13)) THEN substring(line, 1, length(line) - 1) ELSE line END AS b FROM dict_lines),
split_lines AS (SELECT line, string_split(b, chr(9)) AS f FROM body),
parsed AS (
  SELECT line,
    coalesce(len(f) = 3 AND regexp_full_match(f[1], '[0-9]{1,38}') AND regexp_full_match(f[3], '[0-9]{1,38}') AND length(f[2]) > 0
      AND TRY_CAST(f[1] AS HUGEINT) <= 2147483647 AND TRY_CAST(f[3] AS HUGEINT) BETWEEN 1 AND 9223372036854775807, false) AS well,
    f FROM split_lines),
wf AS (SELECT line, CAST(f[1] AS INTEGER) AS term_id, f[2] AS term, CAST(f[3] AS BIGINT) AS df FROM parsed WHERE well),
valid AS (SELECT term_id, term, df FROM wf
  WHERE term_id IN (SELECT term_id FROM wf GROUP BY term_id HAVING count(*) = 1)
    AND term IN (SELECT term FROM wf GROUP BY term HAVING count(*) = 1)),
vsize AS (SELECT CAST(coalesce(max(term_id) + 1, 0) AS INTEGER) AS v FROM valid),
last_bag AS (SELECT doc_id, arg_max(coalesce(pairs, []), (file_name, row_no)) AS pairs FROM bag_files GROUP BY doc_id),
bag_pairs AS (
  SELECT doc_id, pairs[2 * i + 1] AS term_id, pairs[2 * i + 2] AS tf
  FROM last_bag, unnest(range(CAST(floor(coalesce(len(pairs), 0) / 2) AS BIGINT))) AS u(i)),
matrix_entries AS (SELECT doc_id, term_id, CAST(sum(tf) AS INTEGER) AS tf FROM bag_pairs WHERE term_id IS NOT NULL GROUP BY doc_id, term_id)
