"""tidings: newest-first keyword search over large categorised text corpora, on Spark.

The package loads delivered CSV files into an ordered article table, reduces plain-language
questions to a search keyword (by a built-in rule or a language model you supply), and answers
whole request logs or request streams with the newest matching articles, pages and totals.

Subpackages:
    functions  column expressions (trimming, folding, title, keyword rule, reply and URL parsing)
    sources    readers for the stored tables, the request log, model replies and CSV deliveries
    operators  reusable DataFrame operators (ranking, many-keyword matching, sketches, repeats)
    plans      end-to-end batch jobs, one function per job, each taking (spark, root, ...)
    streaming  Structured Streaming versions of the request and ingest jobs
"""

__version__ = "0.1.0"
