SELECT CAST(row_number() OVER (ORDER BY records DESC, author) AS INTEGER) AS rank, author, records
FROM (SELECT author, count(*) AS records FROM pages WHERE author <> '' GROUP BY author)
ORDER BY records DESC, author LIMIT 10
