"""Structured Streaming versions of the ingest jobs.

Landed files and downloads arrive as new Parquet files in a folder.  Each
micro-batch is handled by ``foreachBatch`` with the same batch code as the
one-off jobs, and every step that writes is made repeatable under its batch
id, so a query restarted from its checkpoint neither loses nor repeats a
file, a ledger row or a published snapshot.  No watermark is set: a file that
lands late is handled when it lands, whatever its date.
"""
