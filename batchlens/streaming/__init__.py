"""Structured Streaming jobs that keep results current as line files arrive.

Each job reads a folder of Parquet line tables as a file stream, keeps its
progress and operator state in a checkpoint folder, and writes every
micro-batch with ``foreachBatch`` into a folder ``batch_id=<n>``, replacing that
folder if the batch is replayed after a failure. A restart therefore neither
loses nor double counts lines.
"""
