"""tidemark: change-data-capture user pipelines on Apache Spark.

The library turns change records of four operational user tables (profile,
preferences, privacy, compliance) into analytics-ready user tables: it reduces
change logs to current state, joins the sections into one business event per
user, enriches events with a ZIP code and a consent flag, validates sections
against their contracts, keeps history and latest-state tables, and derives
marketing profiles and engagement metrics. Every operator is a function from
DataFrames to DataFrames, so the same logic serves batch jobs and Structured
Streaming queries.

Packages:

* ``tidemark.sources``   readers and decoders of change records, events and address files
* ``tidemark.functions`` column expressions for open JSON, text rules and contracts
* ``tidemark.operators`` the relational operators (latest state, joins, lookups, metrics)
* ``tidemark.sinks``     history, latest and metric tables on Parquet
* ``tidemark.streaming`` the long-running streaming jobs
* ``tidemark.plans``     end-to-end jobs over a folder of input tables
"""

__version__ = "0.1.0"
