"""Named queries: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding one Parquet line table per feed
(``corpus_lines.parquet``, ``access_log.parquet``, ...). The ``.sql`` files
beside these modules state, for DuckDB over the same tables, what each query
returns; the tests compare the two.
"""
