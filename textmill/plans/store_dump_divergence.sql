, latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY timestamp DESC, dump_file DESC, end_offset DESC) AS rn
                 FROM pages WHERE doc_id IS NOT NULL) WHERE rn = 1)
SELECT s.doc_id, s.timestamp AS store_timestamp, d.timestamp AS dump_timestamp,
       CASE WHEN d.timestamp > s.timestamp THEN 'dump' WHEN d.timestamp < s.timestamp THEN 'store' ELSE 'same' END AS newer,
       s.title <> d.title AS title_differs, s.author <> d.author AS author_differs,
       s.categories <> d.categories AS categories_differ, s.text <> d.record AS text_differs
FROM page_store s JOIN latest d USING (doc_id)
