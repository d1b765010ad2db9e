SELECT dump_file, end_offset, list_filter(tokens, lambda t: NOT list_contains(
  ['a','an','and','are','as','at','be','but','by','for','if','in','into','is','it','no','not','of','on','or','such',
   'that','the','their','then','there','these','they','this','to','was','will','with'], t)) AS tokens FROM pages
