"""stratum: layered Bronze -> Silver -> Gold data jobs on Spark.

The package turns raw files, API payloads and message streams into checked,
query-ready tables:

* ``sources``   -- readers for CSV, JSON lines, Parquet and message topics, and
                   the table writers every layer goes through.
* ``functions`` -- column expressions: UTC calendar parts, JSON decoding and
                   encoding, display formatting.
* ``operators`` -- reusable DataFrame operators: data-quality rules and gates,
                   keyed deduplication, top-k, distributed running totals and
                   ranks, size-checked joins, upserts and table versions.
* ``plans``     -- the jobs of each domain (taxi, tracks, weather, orders,
                   retail, staff, customers, star reports), each a set of
                   ``(spark, data_dir) -> DataFrame`` entry points.
* ``streaming`` -- Structured Streaming variants of the ingest and aggregate
                   jobs, checkpointed and drained with ``availableNow``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
