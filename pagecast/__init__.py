"""Page-creation analytics on Spark.

The package turns a feed of wiki page-creation events into keyed views (hourly counts per site and
user, first pages, page lookups) and answers reports over them. Every operator is a function from
DataFrame to DataFrame built from Spark's own expressions, so the same logic serves batch
backfills and Structured Streaming.

Modules:

- ``functions``: column expressions (event-time parsing, hour buckets, JSON checks, URL decoding).
- ``sources``: table readers, log-record deduplication and keyed-table writers.
- ``operators``: ingest, the keyed views, reports, request answering, sketches and the bot scorer.
- ``plans``: ready-to-run jobs that read a folder of tables and return the result DataFrame.
- ``streaming``: Structured Streaming jobs that keep the views current.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
