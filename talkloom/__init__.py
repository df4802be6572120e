"""talkloom: Spark jobs for a talk catalog, viewing history and book recommendations.

The package turns raw talk extracts, a viewing log, a book catalog and an API
request log into catalog documents, tag rankings, per-user interest profiles,
book recommendations and API replies.  Every job is a DataFrame plan, so it
runs the same on a laptop and on a cluster.

Layout:
  sources    reading and writing tables, CSV extracts and document collections
  functions  column expressions (text tokens, JSON decoding, encodings)
  operators  DataFrame -> DataFrame building blocks
  plans      runnable jobs: each takes (spark, data_root) and returns a DataFrame
  streaming  Structured Streaming versions of the log-driven jobs
"""

__version__ = "0.1.0"
