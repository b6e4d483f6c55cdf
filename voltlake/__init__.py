"""voltlake: electricity-utility data engineering on Spark.

Loads grid-asset, meter and generation data into bronze, silver and gold
tables, cleanses and profiles them, checks their integrity, joins them into
analysis-ready facts and dimensions, and derives repeatable synthetic columns,
all as lazy DataFrame plans built from Spark's own functions.

Layout:
    sources    CSV scans and sinks, the layered table warehouse, entity schemas
    operators  table-level DataFrame -> DataFrame building blocks
    functions  column expressions (derived measures, keyed random draws)
    plans      the jobs: each takes (spark, source_dir) and returns a DataFrame
    streaming  Structured Streaming landings, alerts and running aggregates
"""

__version__ = "0.1.0"
