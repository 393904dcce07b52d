"""ledgerline: incremental ingestion of core-banking records on Apache Spark.

The library extracts new source rows above a saved id cursor, publishes them as
keyed JSON events, lands every topic message once per position in a raw table,
validates and types the pending events (recording one error per bad event), and
keeps typed stage tables current with last-arrival-wins upserts. The same
DataFrame operators serve batch jobs, Structured Streaming jobs, table-contract
checks and monitoring reports.

Packages:
    specs        entity descriptions (columns, keys, topics, event types)
    functions    column expressions: JSON decoding, typing, encoding
    sources      readers and writers for tables and topic logs
    operators    DataFrame -> DataFrame building blocks
    streaming    restartable Structured Streaming jobs (landing, staging)
    plans        named jobs and reports over a folder of tables
"""

__version__ = "0.1.0"
