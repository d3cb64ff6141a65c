"""Structured Streaming versions of the ingestion jobs.

Every stream writes through ``foreachBatch`` into staged Parquet tables.  The micro-batch id (epoch) is
recorded with each table version, so a micro-batch replayed after a restart is recognised and skipped:
together with the stream checkpoint (input offsets) this gives exactly-once results.
"""
