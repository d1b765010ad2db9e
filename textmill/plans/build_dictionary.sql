SELECT term_id, term, df FROM dictionary
