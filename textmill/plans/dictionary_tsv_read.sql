SELECT term_id, term, df FROM valid
