"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.sources.lines import LINE_SCHEMA

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def line_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of line-table rows from the Parquet files in ``folder`` matching ``file_glob``."""
    reader = spark.readStream.schema(LINE_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (executor disk, checkpointed) unless a provider is already chosen.

    Dedupe state grows with the number of distinct lines, which does not fit
    in executor memory for long-running feeds.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def batch_writer(out_dir: str, partition_by: list[str] | None = None):
    """``foreachBatch`` function writing each micro-batch to ``out_dir/batch_id=<n>`` (replaced on replay)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        writer = batch.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{out_dir}/batch_id={batch_id}")
    return write
