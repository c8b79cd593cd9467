"""Running totals of a streaming aggregation, and the latest value of each key.

In update mode every micro-batch brings the keys it changed with their new
totals, stored under ``kind=changes``. Every so many batches the totals so far
are stored whole under ``kind=snapshot``; readers start from the newest snapshot
and read only the changes after it, however long the stream has run.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SNAPSHOT_EVERY = 20
_BATCH = re.compile(r"/kind=(\w+)/batch_id=(\d+)/")


def latest_totals(spark: SparkSession, out_dir: str, key: list[str], before: int | None = None) -> DataFrame:
    """The totals of every key as last written, or as they were before batch ``before``.

    A batch stores its snapshot of earlier batches before its own changes. A
    snapshot older than some changes is therefore complete, also while the
    stream runs or after it was stopped halfway.
    """
    versions = spark.read.parquet(out_dir)
    batches = {(kind, int(number)) for file in versions.inputFiles() for kind, number in _BATCH.findall(file)}
    changes = [n for kind, n in batches if kind == "changes" and (before is None or n < before)]
    newest = max(changes, default=-1)
    start = max((n for kind, n in batches if kind == "snapshot" and n < newest), default=-1)
    kind, batch = F.col("kind"), F.col("batch_id")
    used = ((kind == "snapshot") & (batch == start)) | ((kind == "changes") & (batch > start) & (batch <= newest))
    values = [c for c in versions.columns if c not in (*key, "kind", "batch_id")]
    return (versions.where(used).groupBy(*key).agg(F.max_by(F.struct(*values), "batch_id").alias("_last"))
            .select(*key, "_last.*"))


def totals_writer(out_dir: str, key: list[str], snapshot_every: int = SNAPSHOT_EVERY):
    """``foreachBatch`` function that stores changed totals; a replayed batch replaces what it wrote before."""
    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % snapshot_every == 0:
            totals = latest_totals(batch.sparkSession, out_dir, key, before=batch_id)
            totals.write.mode("overwrite").parquet(f"{out_dir}/kind=snapshot/batch_id={batch_id - 1}")
        batch.write.mode("overwrite").parquet(f"{out_dir}/kind=changes/batch_id={batch_id}")
    return write
