SELECT term, df FROM doc_freq
