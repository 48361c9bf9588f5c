"""Structured Streaming jobs over an arriving edge log.

Records land as parquet files in a landing folder; each job reads them with
the file stream source (oldest files first), keeps its progress in a
checkpoint folder, and maintains stored tables that survive restarts.

Every stored table is written by ``foreachBatch`` into a folder per
micro-batch (``batch=<id>``), overwritten when a batch is replayed after a
failure, so a restarted job neither loses nor repeats rows.
"""

__all__ = [
]
