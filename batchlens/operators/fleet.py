"""Vehicle register, odometer readings and service-date forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.functions.parse import field, split_fields, strict_date, strict_int
from batchlens.operators.relational import merge_latest

VEHICLE_COLUMNS = ["file_name", "line_pos", "vehicle_id", "name", "state", "service_interval"]
USAGE_COLUMNS = ["file_name", "line_pos", "vehicle_id", "usage_rate", "current_usage", "capture_date"]
FORECASTS = 5


def parse_vehicles(lines: DataFrame) -> DataFrame:
    """``vehicle_id,name,state,service_interval``; ``reason`` is null for valid lines."""
    f = split_fields(F.col("line"), ",")
    vid = strict_int(field(f, 1), "bigint")
    interval = strict_int(field(f, 4), "int")
    reason = (F.when(F.size(f) != 4, F.lit("field_count"))
              .when(vid.isNull(), F.lit("bad_vehicle_id"))
              .when(interval.isNull(), F.lit("bad_service_interval")))
    return lines.select("file_name", "line_pos", "line", vid.alias("vehicle_id"),
                        field(f, 2).alias("name"), field(f, 3).alias("state"),
                        interval.alias("service_interval"), reason.alias("reason"))


def parse_usage(lines: DataFrame) -> DataFrame:
    """``vehicle_id,usage_rate,current_usage,capture_date``; ``reason`` is null for valid lines."""
    f = split_fields(F.col("line"), ",")
    vid = strict_int(field(f, 1), "bigint")
    rate = strict_int(field(f, 2), "int")
    usage = strict_int(field(f, 3), "bigint")
    date = strict_date(field(f, 4))
    reason = (F.when(F.size(f) != 4, F.lit("field_count"))
              .when(vid.isNull(), F.lit("bad_vehicle_id"))
              .when(rate.isNull(), F.lit("bad_usage_rate"))
              .when(usage.isNull(), F.lit("bad_current_usage"))
              .when(date.isNull(), F.lit("bad_capture_date")))
    return lines.select("file_name", "line_pos", "line", vid.alias("vehicle_id"), rate.alias("usage_rate"),
                        usage.alias("current_usage"), date.alias("capture_date"), reason.alias("reason"))


def valid(parsed: DataFrame, columns: list[str]) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*columns)


def current_vehicles(vehicles: DataFrame) -> DataFrame:
    """The last registration of each vehicle in (file_name, line_pos) order.

    ``max_by`` is an ordinary aggregate: it combines map-side, so a vehicle
    registered many times never gathers its rows in one task.
    """
    latest = F.max_by(F.struct("name", "state", "service_interval"), F.struct("file_name", "line_pos"))
    return (vehicles.groupBy("vehicle_id").agg(latest.alias("v"))
            .select("vehicle_id", "v.name", "v.state", "v.service_interval"))


def merge_vehicles(table: DataFrame, registrations: DataFrame) -> DataFrame:
    """Merge newly read register lines into a vehicle table keyed by vehicle_id.

    A later register line replaces the stored row; among the new lines the
    last in (file_name, line_pos) order wins.
    """
    return merge_latest(table, registrations, ["vehicle_id"], ["name", "state", "service_interval"],
                        ["file_name", "line_pos"])


def vehicle_usage_join(vehicles: DataFrame, usage: DataFrame) -> DataFrame:
    """Every registration paired with every reading of the same vehicle id.

    Both sides grow with the data, so the planner chooses the strategy; with
    adaptive execution a pool vehicle that appears in many readings has its
    join partition split across tasks.
    """
    v = vehicles.select("vehicle_id", "name", "state", "service_interval")
    u = usage.select("vehicle_id", "usage_rate", "current_usage", "capture_date")
    return v.join(u, "vehicle_id")


def forecast_dates(capture_date, interval, rate, count: int = FORECASTS):
    """``count`` dates ``capture_date + i * step`` days, step = interval / rate truncated; null for rate 0.

    The day offsets are computed in 64 bits; an offset or date beyond the
    representable range gives a null date instead of failing the job.
    """
    whole = F.expr(f"{interval} div nullif({rate}, 0)")
    return F.when(F.col(rate) != 0, F.transform(
        F.sequence(F.lit(1), F.lit(count)),
        lambda i: F.try_add(F.col(capture_date), (i.cast("bigint") * whole).try_cast("int"))))


def service_forecast(joined: DataFrame) -> DataFrame:
    """Five forecast service dates per joined registration and reading."""
    return joined.select("vehicle_id", "name", "state", "service_interval", "usage_rate", "capture_date",
                         forecast_dates("capture_date", "service_interval", "usage_rate").alias("forecast"))


def vehicle_forecast_lookup(vehicles: DataFrame, usage: DataFrame, vehicle_id: int) -> DataFrame:
    """Forecasts of one vehicle; the id filter is applied to both sides before the join."""
    v = vehicles.where(F.col("vehicle_id") == vehicle_id)
    u = usage.where(F.col("vehicle_id") == vehicle_id)
    return (service_forecast(vehicle_usage_join(v, u))
            .select("vehicle_id", "usage_rate", "capture_date", "forecast"))
