"""weft: web-corpus, link-graph and numeric-series analytics as Spark DataFrame jobs.

Layers:

* ``weft.functions``  column expressions (terms, ids, numbers, dates, links, page text)
* ``weft.sources``    readers and writers (line tables, web archives, stored tables)
* ``weft.operators``  DataFrame -> DataFrame operators (index, graph, stats, search, web)
* ``weft.plans``      end-to-end jobs over a folder of input tables
* ``weft.streaming``  incremental versions of the jobs on Structured Streaming
"""

__version__ = "0.1.0"
