"""Queries over the vehicle register (``fleet_vehicles``) and readings (``fleet_usage``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.operators import fleet
from batchlens.plans.common import ingest_checked
from batchlens.session import new_output_dir, table_path
from batchlens.sources.lines import read_lines
from batchlens.sources.sinks import write_and_read, write_table

LOOKUP_VEHICLE = 1000


def _vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.parse_vehicles(read_lines(spark, table_path(tables_dir, "fleet_vehicles")))


def _usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.parse_usage(read_lines(spark, table_path(tables_dir, "fleet_usage")))


def valid_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.valid(_vehicles(spark, tables_dir), fleet.VEHICLE_COLUMNS)


def valid_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.valid(_usage(spark, tables_dir), fleet.USAGE_COLUMNS)


def ingest_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed register lines; malformed lines go to the quarantine with a reason."""
    return ingest_checked(spark, _vehicles(spark, tables_dir), fleet.VEHICLE_COLUMNS, "vehicles")


def ingest_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings; malformed lines go to the quarantine with a reason."""
    return ingest_checked(spark, _usage(spark, tables_dir), fleet.USAGE_COLUMNS, "usage")


def current_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vehicle table keyed by id, later register lines replacing earlier ones.

    The register is merged into an empty vehicle table stored under the shared
    folder (:func:`run_vehicle_merge`); the merged table is read back.
    """
    out = new_output_dir(spark, "vehicles")
    empty = spark.createDataFrame([], "vehicle_id bigint, name string, state string, service_interval int")
    write_table(empty, f"{out}/v0")
    return run_vehicle_merge(spark, f"{out}/v0", valid_vehicles(spark, tables_dir), f"{out}/v1")


def run_vehicle_merge(spark: SparkSession, table_dir: str, registrations: DataFrame, new_dir: str) -> DataFrame:
    """Merge register lines into the vehicle table at ``table_dir``, writing the new version to ``new_dir``."""
    write_table(fleet.merge_vehicles(spark.read.parquet(table_dir), registrations), new_dir)
    return spark.read.parquet(new_dir)


def vehicle_usage_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registration paired with every reading of the vehicle."""
    return fleet.vehicle_usage_join(valid_vehicles(spark, tables_dir), valid_usage(spark, tables_dir))


def service_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fleet job: five service dates per reading, written to a new folder."""
    return write_and_read(fleet.service_forecast(vehicle_usage_join(spark, tables_dir)),
                          new_output_dir(spark, "service-forecast"))


def vehicle_forecast_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts of the pool vehicle 1000."""
    return fleet.vehicle_forecast_lookup(valid_vehicles(spark, tables_dir), valid_usage(spark, tables_dir),
                                         LOOKUP_VEHICLE)
