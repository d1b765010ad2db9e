SELECT CAST(term_id AS BIGINT) AS line_no, CAST(term_id AS VARCHAR) || chr(9) || term || chr(9) || CAST(df AS VARCHAR) AS line FROM dictionary
