"""Structured Streaming jobs over the view log.

* ``ingest``: the log as a stream into the month-partitioned table, exactly
  once through the file sink and its checkpoint.
* ``counts``: per-day service counts and per-channel hourly audiences kept
  current as rows arrive. Each micro-batch is reduced to partial aggregates
  keyed by (period, entity, user) and written under its batch id, so a
  replayed batch overwrites itself; the result is the aggregate of all
  partials. Late and repeated rows simply add to their own period; no
  watermark drops them.
"""
