, st AS (SELECT regexp_extract_all(lower(translate(regexp_replace(text, '</?[A-Za-z0-9]+>|\[\[:?Category:', ' ', 'g'), 'İΣ', 'iσ')), '{token_pattern}') AS tokens FROM page_store),
sdf AS (SELECT term, count(*) AS df FROM (SELECT unnest(list_distinct(tokens)) AS term FROM st) GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY df DESC, term) - 1 AS INTEGER) AS term_id, term, df FROM sdf WHERE df > 50
