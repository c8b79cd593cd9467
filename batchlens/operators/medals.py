"""Medal result files: comma-separated athlete rows with repeated headers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.functions.parse import field, split_fields, strict_int
from batchlens.operators.relational import ranked_desc

HEADER_PREFIX = "Athlete"
MEDAL_COLUMNS = ["file_name", "line_pos", "name", "country", "year", "category",
                 "gold", "silver", "bronze", "total"]


def drop_header_lines(lines: DataFrame, prefix: str = HEADER_PREFIX) -> DataFrame:
    """Drop empty lines and every line starting with ``prefix``, wherever it occurs."""
    return lines.where((F.col("line") != "") & ~F.col("line").startswith(prefix))


def parse_medals(lines: DataFrame) -> DataFrame:
    """Split non-header lines on every comma and type them; ``reason`` is null when valid.

    A valid line has exactly 8 fields, and year, gold, silver, bronze and total
    are strict base-10 integers in int range. Text fields stay verbatim (no
    quoting, no trimming).
    """
    body = drop_header_lines(lines)
    f = split_fields(F.col("line"), ",")
    nums = {name: strict_int(field(f, i), "int")
            for name, i in [("year", 3), ("gold", 5), ("silver", 6), ("bronze", 7), ("total", 8)]}
    wrong_count = F.size(f) != 8
    bad_number = F.lit(False)
    for col in nums.values():
        bad_number = bad_number | col.isNull()
    reason = (F.when(wrong_count, F.lit("field_count"))
              .when(bad_number, F.lit("bad_integer")))
    return body.select(
        "file_name", "line_pos", "line",
        field(f, 1).alias("name"), field(f, 2).alias("country"), nums["year"].alias("year"),
        field(f, 4).alias("category"), nums["gold"].alias("gold"), nums["silver"].alias("silver"),
        nums["bronze"].alias("bronze"), nums["total"].alias("total"),
        reason.alias("reason"))


def valid_medals(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*MEDAL_COLUMNS)


def medals_per_country(medals: DataFrame) -> DataFrame:
    """Summed stored totals per country with a 1-based rank (medals desc, country asc)."""
    sums = medals.groupBy("country").agg(F.sum("total").cast("bigint").alias("medals"))
    ranked = ranked_desc(sums, "medals", ["country"])
    return ranked.select("country", "medals", F.col("rank").cast("int"))


def country_medal_table(medals: DataFrame) -> DataFrame:
    """Per country: summed gold, silver, bronze, total, and lines whose total differs from the medal sum."""
    medal_sum = F.col("gold").cast("bigint") + F.col("silver") + F.col("bronze")
    return medals.groupBy("country").agg(
        F.sum("gold").cast("bigint").alias("gold"),
        F.sum("silver").cast("bigint").alias("silver"),
        F.sum("bronze").cast("bigint").alias("bronze"),
        F.sum("total").cast("bigint").alias("total"),
        F.count_if(F.col("total") != medal_sum).alias("mismatched"))
