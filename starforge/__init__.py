"""starforge: a PySpark engine that turns flat sales records into a dimensional warehouse.

The library reads the wide 50-field pet-shop sale record from Parquet, CSV drop folders or a
JSON message stream, builds snowflake and star schemas with repeatable survivors and gap-free
surrogate keys, computes report marts and analytic queries over them, checks the warehouse
against its source, and keeps a star schema current with Structured Streaming.

Modules:

- ``functions``: column expressions (strict date and number parsing, names, money text).
- ``operators``: reusable DataFrame operators (first row per key, gap-free numbering,
  ranking and top-k that scale past one partition, constraint counts).
- ``sources``: readers and writers (Parquet tables, CSV folders, JSON messages, JDBC).
- ``plans``: the warehouse model, marts, analytic queries, checks, reports and whole jobs.
- ``streaming``: the micro-batch job that keeps the streaming star schema current.
"""

__version__ = "0.1.0"
