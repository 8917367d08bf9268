"""tillwatch: retail sales marts and pipeline monitoring as Spark jobs.

Sub-packages:

- ``sources``   table schemas, readers and writers (Parquet tables, views, seeds,
  outbox, day-partitioned stores).
- ``functions`` column-level helpers shared by the operators (exact decimal
  ratios, tick grids, series ids).
- ``operators`` DataFrame-in / DataFrame-out building blocks: staging and marts,
  data-quality checks, log labelling, StatsD series, alert rules, catalog and
  lineage.
- ``plans``     end-to-end jobs that read the landed tables from a folder and
  compose the operators; each takes ``(spark, root)``.
- ``streaming`` Structured Streaming versions of the continuous paths.
"""

__all__ = ["session"]
