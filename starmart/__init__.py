"""starmart: a star-schema warehouse for a chain of bicycle shops, built as Spark jobs.

Subpackages:

- ``sources``: declared-schema readers for lake files and live JDBC tables, and the
  versioned warehouse writer.
- ``functions``: column helpers (date keys, text filling), size-checked broadcast joins,
  skew-safe numbering, shared work folders and concurrent job submission.
- ``operators``: dimensions, the management bridge, facts, the accumulating snapshot,
  change-feed merging and integrity checks, each a function of DataFrames.
- ``plans``: the reports, one runnable function per query over a source folder, and the
  warehouse jobs that write.
- ``streaming``: Structured Streaming maintenance of headers, pending counts and the
  snapshot from the change feed.
"""

__version__ = "0.1.0"
