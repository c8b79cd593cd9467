"""Allow and block lists for URLs, matched by a sorted sweep over reversed host names.

Written back to front (``com, example, www``), a host and all of its subdomains
form one interval of the sort order. Intervals of hosts with equally many labels
never overlap, so a sweep over the sorted keys needs one slot for each number of
labels: the rules of the last such host passed. Together the slots are the stack
of nested rules, and those whose host is a prefix of the current key are active.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchlens.session import shared_dir

ALLOW = "allow"
BLOCK = "block"
# Ends each label of a key; sorts before anything that a host name holds.
_END = "\x01"


def host_of(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The labels of a host, last label first, each ended."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), _END), F.lit(_END))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = ALLOW) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``.

    ``rules`` has ``host``, ``path`` (starting with ``/``) and ``verdict``. A
    rule fits its host and all subdomains where the URL's path starts with the
    rule's. The longest host and path together win, then the longer host, then
    a block. ``rule`` is the winner's host and path, null if none fits; then
    the verdict is ``default``. URLs that are null or lack ``://`` have an
    empty host and fit no rule. Columns of ``pages`` with the new names are
    replaced. The rules of one host travel as one array, so a rule list may be
    long but should not hold millions of paths for a single host.

    Hosts and pages are sorted together by range partitioning, which may split
    a frequent host, and even a frequent or missing URL, over tasks. What a partition starts with comes from the
    earlier ones: one row per partition.
    """
    shared_dir(pages.sparkSession)
    url = F.col(url_col)
    kept = [F.col(c) for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    urls = pages.select(F.struct(*kept, host_of(url).alias("host"), path_of(url).alias("path")).alias("page"))
    # Maps cannot be hashed.
    spread = F.xxhash64(*[f"page.`{name}`" for name, kind in urls.select("page.*").dtypes if "map<" not in kind])
    urls = urls.select(host_key(F.col("page.host")).alias("key"), spread.alias("tie"), "page")
    entry = F.struct((F.length("host") + F.length("path")).alias("length"), F.length("host").alias("host_length"),
                     (F.col("verdict") == BLOCK).cast("int").alias("strict"), "host", "path", "verdict")
    hosts = (rules.where("host != ''").groupBy(host_key(F.col("host")).alias("key")).agg(F.collect_set(entry).alias("entries"))
             .withColumn("labels", F.size(F.split("key", _END)) - 1))
    depths = sorted(row[0] for row in hosts.select("labels").distinct().collect())  # a host has at most 127 labels

    # Rules sort before the pages of their own host: a null tie comes first.
    slots = [f"slot_{d}" for d in depths]
    opened = hosts.select("key", *[F.when(F.col("labels") == d, F.struct("key", "entries")).alias(s) for d, s in zip(depths, slots)])
    dealt = (urls.unionByName(opened, allowMissingColumns=True).repartitionByRange("key", "tie")
             .withColumn("part", F.spark_partition_id()).checkpoint())
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    last = dealt.groupBy("part").agg(F.lit(True).alias("any"), *[F.max_by(s, F.when(F.col(s).isNotNull(), F.col("key"))).alias(s) for s in slots])
    carried = last.select("part", *[F.last(s, True).over(earlier).alias(f"before_{s}") for s in slots])
    sweep = Window.partitionBy("part").orderBy("key", "tie").rowsBetween(Window.unboundedPreceding, 0)
    swept = dealt.select("part", "key", "page", *[F.last(s, True).over(sweep).alias(s) for s in slots]).where("page IS NOT NULL")
    stack = [F.coalesce(F.col(s), F.col(f"before_{s}")) for s in slots]
    fitting = [F.when(F.startswith(F.col("key"), rules_at["key"]),
                      F.filter(rules_at["entries"], lambda rule: F.startswith(F.col("page.path"), rule["path"]))) for rules_at in stack]
    none = F.array().cast("array<struct<length:int,host_length:int,strict:int,host:string,path:string,verdict:string>>")
    best = F.array_max(reduce(F.concat, [F.coalesce(f, none) for f in fitting], none))
    return (swept.join(F.broadcast(carried), "part").withColumn("best", best)
            .select("page.*", F.concat("best.host", "best.path").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
