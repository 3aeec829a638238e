"""tablewright: load, check, update and report on tabular data with Spark.

The package reads raw book, price-offer, music, product and passenger data, shapes it into
typed tables, applies an ordered change feed to a product catalogue with an audit log, and
publishes filter, join, aggregate and top-k reports.  Everything is expressed as DataFrame
operations so that Catalyst plans it and the work spreads over the cluster.

Layout:

* ``functions`` - column expressions (strict date and parameter parsing, name keys, means).
* ``operators`` - reusable DataFrame-to-DataFrame operators (gap-free numbering, data-quality
  checks, connected components, preceding-window maxima, change-feed resolution and merge).
* ``sources`` - readers and writers (header-bound and positional CSV, JSON-array files,
  MessagePack files, JSON-lines exports, versioned table snapshots).
* ``plans`` - the jobs and reports for each data set, as functions of ``(spark, base_dir)``.
* ``streaming`` - Structured Streaming versions of the loads and the change feed.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
