"""What to do with lines that fail parsing: fail, drop, flag or quarantine.

Every parser in this package returns all input lines with their typed fields
and a ``reason`` column that is null for a valid line. :func:`apply_policy`
turns that into the table a caller wants. The ``fail`` policy raises inside a
filter: an unused ``raise_error`` column would be pruned by the optimizer and
never run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POLICIES = ("fail", "drop", "flag")


def apply_policy(parsed: DataFrame, columns: list[str], on_error: str = "fail") -> DataFrame:
    """Valid rows under ``on_error``.

    ``fail``: the valid rows, and the job fails on the first invalid line with
    its file, position and reason. ``drop``: the valid rows only. ``flag``:
    every row, typed fields null where invalid, with the ``reason`` column.
    (Writing invalid lines to a quarantine is :func:`batchlens.sources.sinks.write_checked`.)
    """
    if on_error not in POLICIES:
        raise ValueError(f"on_error must be one of {POLICIES}, not {on_error!r}")
    ok = F.col("reason").isNull()
    if on_error == "flag":
        return parsed.select(*columns, "reason")
    if on_error == "drop":
        return parsed.where(ok).select(*columns)
    message = F.concat(F.lit("invalid line "), F.col("file_name"), F.lit(":"),
                       F.col("line_pos").cast("string"), F.lit(": "), F.col("reason"))
    return parsed.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(message))).select(*columns)
