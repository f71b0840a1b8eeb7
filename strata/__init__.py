"""strata: analytics jobs expressed as Spark DataFrame plans.

The package is organised by role:

* ``sources``   -- readers and parsers that turn raw inputs (text lines, CSV,
  JSON, archives, message topics, document stores) into typed DataFrames.
* ``functions`` -- column expressions shared by many jobs (tokenizers, date
  parsing, JSON decoding).
* ``operators`` -- DataFrame -> DataFrame transforms: aggregations, lookups,
  splits, Bloom filters, models and text annotation.
* ``plans``     -- runnable jobs ``(spark, tables_dir) -> DataFrame`` that read
  the input tables and compose operators into one report.
* ``streaming`` -- Structured Streaming versions of the counting and ingest
  jobs, driven by checkpoints.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
