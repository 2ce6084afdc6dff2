"""fleamart: Spark jobs for second-hand phone marketplace listings.

The package turns stored marketplace pages and raw market exports into clean,
typed and enriched listing tables, and computes price analytics over them.

Layout:
  functions/  Column -> Column rules (patterns, casts, dates, text attributes)
  operators/  DataFrame -> DataFrame building blocks (cleaning, enrichment,
              page extraction, registry work, analytics, graph and similarity)
  sources/    readers and writers (Parquet tables, market CSV files, JDBC)
  plans/      composed jobs over a folder of tables, one function per job
  streaming/  incremental versions of the jobs on Structured Streaming

``python -m fleamart --help`` lists the command-line jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
