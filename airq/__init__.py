"""airq: air-quality sensor time series as composable Spark DataFrame operators.

The package turns landed API pages into station and reading tables, cleans them
(deduplication, geographic and physical range checks, per-series outlier fences),
flags readings above health limits and derives monthly statistics, station
feature profiles and data-quality audits. Every operator is a plain
``DataFrame -> DataFrame`` or ``Column -> Column`` function built from Spark's
own expressions, so Catalyst can prune, push down and fuse them.

Layout:
    functions/  scalar Column helpers (parameter names, seasons, WHO flag, dates)
    sources/    table readers with declared types, API page decoding, sinks
    operators/  cleaning, quantiles, features, summaries, audits, episodes, ingest
    plans/      jobs of (spark, tables_dir) composed from the operators
    streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.3.0"
