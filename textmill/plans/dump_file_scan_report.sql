, per_chunk AS (SELECT dump_file, chunk_no, count(*) AS copies, any_value(length(content)) AS nchars FROM dump_chunks GROUP BY ALL),
basic AS (SELECT dump_file, count(*) AS chunks, CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows, CAST(sum(nchars) AS BIGINT) AS chars FROM per_chunk GROUP BY dump_file),
recs AS (SELECT dump_file, count(*) AS records, max(end_offset) AS last_end FROM records GROUP BY dump_file),
first_part AS (SELECT dump_file, part AS head FROM located WHERE i = 0),
starts AS (SELECT dump_file, before + (i - 1) * 6 AS start_byte FROM (
   SELECT dump_file, i, coalesce(sum(strlen(part)) OVER (PARTITION BY dump_file ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM located) WHERE i > 0),
max_start AS (SELECT dump_file, max(start_byte) AS last_start FROM starts GROUP BY dump_file)
SELECT b.dump_file, b.chunks, b.repeated_rows, CAST(coalesce(r.records, 0) AS BIGINT) AS records,
       coalesce(instr(f.head, '</page>') > 0, false) AS leading_fragment,
       CASE WHEN m.last_start IS NULL THEN false WHEN r.last_end IS NULL THEN true ELSE m.last_start >= r.last_end END AS trailing_fragment,
       b.chars
FROM basic b LEFT JOIN recs r USING (dump_file) LEFT JOIN first_part f USING (dump_file) LEFT JOIN max_start m USING (dump_file)
