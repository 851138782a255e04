"""tierline: bronze -> silver -> gold data pipelines on Apache Spark.

The library loads raw files with their provenance, conforms them to declared
schemas with generated columns, enforces data-quality rules that drop rows or
fail a run, applies keyed upserts in sequence order and publishes partitioned
tables and summaries.  Everything is expressed with DataFrames, Spark SQL and
Structured Streaming so Catalyst plans the work and it scales with the cluster.

Subpackages
-----------
sources    file scans, incremental CSV ingest, file inventory
functions  column expressions: text parsing, date parts, value rendering
operators  expectations, keyed upserts, summaries, profiles, top-k
plans      table layout, commit log (write history), catalog publishing
streaming  triggered and continuous incremental runs
taxi       the taxi-ride pipelines and reports built from the above
"""

__version__ = "0.1.0"
