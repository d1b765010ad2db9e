SELECT * FROM (
 SELECT file_name, row_no, doc_id,
  pairs IS NULL AS is_null,
  coalesce(len(pairs) % 2 = 1, false) AS odd_length,
  coalesce(len(list_distinct(list_filter(pairs, lambda x, i: i % 2 = 1))) < len(list_filter(pairs, lambda x, i: i % 2 = 1 AND x IS NOT NULL)), false) AS repeated_id,
  coalesce(list_bool_or(list_transform(range(2, len(list_filter(pairs, lambda x, i: i % 2 = 1)) + 1), lambda j: list_filter(pairs, lambda x, i: i % 2 = 1)[j] < list_filter(pairs, lambda x, i: i % 2 = 1)[j - 1])), false) AS unsorted,
  coalesce(list_bool_or(list_transform(list_filter(pairs, lambda x, i: i % 2 = 1), lambda x: x < 0 OR x >= v)), false) AS out_of_range,
  coalesce(list_bool_or(list_transform(list_filter(pairs, lambda x, i: i % 2 = 0), lambda x: x < 1)), false) AS bad_count
 FROM bag_files, vsize)
WHERE is_null OR odd_length OR repeated_id OR unsorted OR out_of_range OR bad_count
