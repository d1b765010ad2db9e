SELECT term, df FROM doc_freq WHERE df > 50
