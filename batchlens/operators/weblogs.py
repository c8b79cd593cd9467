"""Web server access logs in combined log format.

A line is parsed by one regular expression anchored at its start; anything may
follow the ninth field. Unmatched lines are kept with ``matched = false`` so
that traffic totals can pool them.

Copies of a line (whole files delivered twice) are identical rows, so parsing
and filtering give the same result before or after removing copies. The
queries therefore narrow rows first and remove copies on ``(file_name,
line_pos)`` afterwards, which shuffles fewer and smaller rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchlens.operators.numbering import number_rows
from batchlens.session import new_output_dir, shared_dir
from batchlens.sources.lines import LINE_KEY
from batchlens.sources.sinks import write_and_read

# Combined log format: ip, identd, user, [time], "request", status, bytes, "referer", "agent".
LOG_PATTERN = r'^([\d.]+) (\S+) (\S+) \[([\w\d:/]+\s[+\-]\d{4})\] "(.+?)" (\d{3}) ([\d\-]+) "([^"]+)" "([^"]+)"'
LOG_FIELDS = ["ip", "identd", "user", "time", "request", "status", "bytes", "referer", "agent"]
# Time stamp inside the brackets, such as 09/Mar/2026:23:05:40 -0300.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
# The user field of an anonymous request, quotes included.
ANONYMOUS_USER = '"-"'

ACCESS_LOG_COLUMNS = ["file_name", "line_pos", "matched", "ip", "identd", "user", "time", "event_time",
                      "request", "status", "bytes", "referer", "agent"]


# The whole line rewritten as its nine groups joined by newlines (see parse_access_log).
LOG_REWRITE = LOG_PATTERN + r"(?s:.*)\z"
LOG_GROUPS_JOINED = "\n".join(f"${i}" for i in range(1, len(LOG_FIELDS) + 1))


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Typed fields of every line; unmatched lines have ``matched`` false and null fields.

    One regular-expression pass per line: ``regexp_replace`` rewrites a
    matching line into its nine groups joined by ``\n`` and leaves any other
    line unchanged, so a line matched exactly when the rewrite changed it, and
    ``split`` recovers the groups. A physical line holds no ``\n``, so no
    group can contain the separator; a value that does hold one (not a
    physical line) is parsed group by group instead.

    The groups come out of a generator (``inline`` of one row). A filter on the
    fields would otherwise move below the rewrite and repeat it for each field
    that it names.
    """
    line = F.col("line")
    rewritten = lines.select("file_name", "line_pos", "line",
                             F.regexp_replace(line, LOG_REWRITE, LOG_GROUPS_JOINED).alias("_groups"))
    single = F.instr(line, "\n") == 0
    matched = F.when(single, F.col("_groups") != line).otherwise(line.rlike(LOG_PATTERN))
    parts = F.when(single, F.split("_groups", "\n", -1)).otherwise(
        F.array(*[F.regexp_extract(line, LOG_PATTERN, i + 1) for i in range(len(LOG_FIELDS))]))
    found = rewritten.select("file_name", "line_pos", "line",
                             F.inline(F.array(F.struct(matched.alias("matched"), F.when(matched, parts).alias("_parts")))))
    group = {name: F.get("_parts", F.lit(i)) for i, name in enumerate(LOG_FIELDS)}
    raw_bytes = group["bytes"]
    byte_count = (F.when(raw_bytes.rlike(r"^-+\z"), F.lit(0).cast("bigint"))
                  .when(raw_bytes.rlike(r"^[0-9]+\z"), raw_bytes.try_cast("bigint")))
    return found.select(
        "file_name", "line_pos", "line", "matched",
        group["ip"].alias("ip"), group["identd"].alias("identd"), group["user"].alias("user"),
        group["time"].alias("time"),
        F.try_to_timestamp(group["time"], F.lit(LOG_TIME_FORMAT)).alias("event_time"),
        group["request"].alias("request"),
        group["status"].cast("int").alias("status"),
        byte_count.alias("bytes"),
        group["referer"].alias("referer"), group["agent"].alias("agent"))


def traffic_key(parsed: DataFrame) -> DataFrame:
    """``(file_name, line_pos, ip, user, request, bytes)`` with unmatched and anonymous lines pooled.

    A matched line whose user is not the quoted ``"-"`` keys on (ip, user,
    request); every other line has the all-null key. Unmatched lines add 0 bytes.
    """
    known = F.col("matched") & (F.col("user") != F.lit(ANONYMOUS_USER))
    return parsed.select(
        *LINE_KEY,
        F.when(known, F.col("ip")).alias("ip"),
        F.when(known, F.col("user")).alias("user"),
        F.when(known, F.col("request")).alias("request"),
        F.when(F.col("matched"), F.col("bytes")).otherwise(F.lit(0).cast("bigint")).alias("bytes"))


def log_traffic(keyed: DataFrame) -> DataFrame:
    """Requests and bytes per (ip, user, request) over distinct lines."""
    # Copies are identical rows, so they key identically: a plain distinct
    # removes them as a hash aggregation on the narrowed row.
    distinct = keyed.distinct()
    return distinct.groupBy("ip", "user", "request").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").cast("bigint").alias("bytes"))


def report_lines(traffic: DataFrame) -> DataFrame:
    """``(ip,user,request) TAB bytes=B TAB n=N``; nulls are written as ``null``."""
    def text(c):
        return F.coalesce(F.col(c).cast("string"), F.lit("null"))
    return traffic.select(F.concat(
        F.lit("("), text("ip"), F.lit(","), text("user"), F.lit(","), text("request"), F.lit(")\tbytes="),
        text("bytes"), F.lit("\tn="), text("requests")).alias("report"))


def error_request_count(parsed: DataFrame, min_status: int = 400) -> DataFrame:
    """One row: errors = distinct matched lines with status >= ``min_status``."""
    failed = parsed.where(F.col("matched") & (F.col("status") >= min_status)).select(*LINE_KEY)
    return failed.distinct().agg(F.count(F.lit(1)).alias("errors"))


def approx_distinct_clients(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct client IPs per UTC day of the event time.

    Copies of a line do not change a distinct count, so no dedupe is needed;
    each day keeps one fixed-size HyperLogLog++ sketch, merged map-side.
    """
    timed = parsed.where(F.col("matched") & F.col("event_time").isNotNull())
    # UTC calendar day from epoch seconds, independent of the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("event_time")) / 86400).cast("int"))
    return (timed.select(day.alias("day"), "ip")
            .groupBy("day").agg(F.approx_count_distinct("ip", rsd).cast("bigint").alias("clients_estimate")))


def _in_slots(requests: DataFrame, gap_seconds: int) -> DataFrame:
    """``requests`` with ``at``, the time in microseconds, and ``slot``, the start of its slot of ``gap_seconds``."""
    at = F.unix_micros("event_time")
    return requests.withColumns({"at": at, "slot": at - F.pmod(at, F.lit(gap_seconds * 1_000_000))})


def _slots(slotted: DataFrame, *sums: Column) -> DataFrame:
    """One row per client and slot: the ``first`` and ``last`` request, and ``sums``."""
    return slotted.groupBy("ip", "slot").agg(F.min("at").alias("first"), F.max("at").alias("last"), *sums)


def _numbered_visits(slots: DataFrame, gap_seconds: int) -> DataFrame:
    """``slots`` with the number of their ``visit``, whose first slot is ``new``.

    A visit ends when the client's next request comes more than ``gap_seconds``
    later, so requests in one slot always share a visit.
    """
    in_order = Window.partitionBy("ip").orderBy("slot")
    new = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap_seconds * 1_000_000, F.lit(True)).cast("int")
    return slots.withColumn("new", new).withColumn("visit", F.sum("new").over(in_order))


def request_slots(requests: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """What each client requested in each slot of ``gap_seconds``; slots of all requests make up the sessions."""
    return _slots(_in_slots(requests, gap_seconds), F.count(F.lit(1)).alias("requests"), F.sum(F.coalesce("bytes", F.lit(0))).alias("bytes"))


def sessions_of_slots(slots: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """The sessions of :func:`client_sessions`, from the result of :func:`request_slots` with the same gap."""
    return (_numbered_visits(slots, gap_seconds).groupBy("ip", "visit")
            .agg(F.timestamp_micros(F.min("first")).alias("started_at"), F.timestamp_micros(F.max("last")).alias("ended_at"),
                 F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"))
            .drop("visit"))


def client_sessions(parsed: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Visits of each client: ip, started_at, ended_at, requests, bytes.

    A visit ends when the client's next request comes more than ``gap_seconds``
    later. Slots of that length are summed up first, map-side. What is then
    ordered per client grows with the days the logs span, not with the client's
    requests.
    """
    return sessions_of_slots(request_slots(_timed_requests(parsed, "bytes"), gap_seconds), gap_seconds)


def page_views(parsed: DataFrame, gap_seconds: int = 1800) -> tuple[DataFrame, int]:
    """The pages requested, in order, and the number of all visits.

    Returns ``visit``, ``place`` and ``page``: places number all views by client
    and time, so that the next view of a visit has the next place. A page is the
    target of a request up to its ``?``; requests without one are left out.

    The parsed requests are written once and read for the visits and for the
    views. Views are moved to their final order first. Copies are then side by
    side, so that neither removing them nor numbering the rest moves rows again.
    """
    spark = parsed.sparkSession
    read = write_and_read(parsed.where("matched").select("matched", *LINE_KEY, "ip", "event_time", "request"), new_output_dir(spark, "requests"))
    numbered = _numbered_visits(_slots(_in_slots(_timed_requests(read), gap_seconds)), gap_seconds)
    # The row number of its first slot tells a visit from those of all clients.
    first = F.max(F.when(F.col("new") == 1, F.col("row"))).over(Window.partitionBy("ip").orderBy("slot"))
    slots = numbered.withColumn("row", F.monotonically_increasing_id()).select("ip", "slot", first.alias("visit"), "new").checkpoint()
    order = ["ip", "event_time", *LINE_KEY]
    page = F.substring_index(F.get(F.split("request", " ", -1), F.lit(1)), "?", 1)
    requests = timed(read).select(*order, "request").repartitionByRange(*order)
    # The first text of a group is found in rows sorted by its key, and the numbering uses the same sort.
    distinct = requests.withColumn("page", page).where("page <> ''").groupBy(*order, "request").agg(F.first("page").alias("page"))
    views = _in_slots(number_rows(distinct.drop("request"), order, "place"), gap_seconds).join(slots, ["ip", "slot"]).select("visit", "place", "page")
    return write_and_read(views, new_output_dir(spark, "page-views")), slots.agg(F.sum("new")).first()[0] or 0


def timed(parsed: DataFrame) -> DataFrame:
    """The matched lines with a time.

    The time comes out of a generator, so that it is read once for each line,
    not again in every filter on it.
    """
    return parsed.where("matched").withColumn("event_time", F.explode(F.array("event_time"))).where("event_time IS NOT NULL")


def _timed_requests(parsed: DataFrame, *columns: str, copies: bool = False) -> DataFrame:
    """``columns`` of all matched lines with a time; distinct ones, unless the caller removes ``copies`` later."""
    requests = timed(parsed).select(*LINE_KEY, "ip", "event_time", *columns)
    return requests if copies else requests.distinct()


def errors_in_context(parsed: DataFrame, min_status: int = 400, slot_seconds: int = 60) -> DataFrame:
    """Each failed request with the client's last request before it that worked (``good_time``, ``good_request``), or nulls.

    Requests are put in order per client and slot of time, so a busy client is
    spread over tasks. Where a slot has no earlier good request, the last one of
    the slots before it counts; those are ordered as one row per slot.

    Requests are moved once, to their slot, and copies are removed there: they do
    not change which good request is the last.
    """
    slot = F.floor(F.unix_seconds("event_time") / slot_seconds).alias("_slot")
    # Stating that the keys are not null keeps the plan of both uses the same, so that their shuffle is shared.
    requests = (_timed_requests(parsed, "request", "status", copies=True).select("*", slot)
                .where("ip IS NOT NULL AND _slot IS NOT NULL").repartition("ip", "_slot"))
    failed = F.coalesce(F.col("status") >= min_status, F.lit(False))
    latest = F.max(F.when(~failed, F.struct("event_time", *LINE_KEY, "request"))).dropFields(*LINE_KEY)
    by_slot = Window.partitionBy("ip").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (requests.groupBy("ip", "_slot").agg(latest.alias("_good"), F.max(failed).alias("_failed"))
               .select("ip", "_slot", "_failed", F.max("_good").over(by_slot).alias("_earlier")).where("_failed").drop("_failed"))
    order = ["event_time", *LINE_KEY, "request", "status"]
    in_slot = Window.partitionBy("ip", "_slot").orderBy(*order)
    good = F.when(~failed, F.struct("event_time", "request"))
    # Copies share a rank; the first of them has it as its row number. Sorting first leaves the good request out of the sorted rows.
    return (requests.sortWithinPartitions("ip", "_slot", *order)
            .select("*", F.last(good, ignorenulls=True).over(in_slot.rowsBetween(Window.unboundedPreceding, -1)).alias("_last"),
                    (F.row_number().over(in_slot) == F.rank().over(in_slot)).alias("_first"))
            .where(failed & F.col("_first"))
            .join(earlier, ["ip", "_slot"]).withColumn("_last", F.coalesce("_last", "_earlier"))
            .select(*LINE_KEY, "ip", "event_time", "request", "status",
                    F.col("_last.event_time").alias("good_time"), F.col("_last.request").alias("good_request")))


def traffic_quantiles(parsed: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Median, 90th and 99th percentile of response sizes per UTC hour, UTC day and client.

    Each group keeps one summary of bounded size, combined map-side. The rank of
    a returned size is wrong by at most one part in ``accuracy``.
    """
    at = F.unix_seconds("event_time")

    def group(grain: str, starts_at: Column, ip: Column) -> Column:
        return F.struct(F.lit(grain).alias("grain"), starts_at.cast("timestamp").alias("starts_at"), ip.cast("string").alias("ip"))

    def start(seconds: int) -> Column:
        return F.timestamp_seconds(at - F.pmod(at, F.lit(seconds)))

    groups = F.array(group("hour", start(3_600), F.lit(None)), group("day", start(86_400), F.lit(None)), group("client", F.lit(None), F.col("ip")))
    sizes = F.percentile_approx("bytes", [0.5, 0.9, 0.99], accuracy)
    return (_timed_requests(parsed, "bytes").where("bytes IS NOT NULL")
            .select(F.explode(groups).alias("of"), "bytes").select("of.*", "bytes")
            .groupBy("grain", "starts_at", "ip").agg(F.count(F.lit(1)).alias("requests"), sizes.alias("sizes"))
            .select("grain", "starts_at", "ip", "requests", *[F.get("sizes", F.lit(i)).alias(name) for i, name in enumerate(("p50", "p90", "p99"))]))


def traffic_bursts(parsed: DataFrame, hours: int = 24, deviations: float = 3.0, least_requests: int = 5) -> DataFrame:
    """Hours in which a client sent far more requests than in the ``hours`` before.

    Returns ``ip``, ``starts_at`` (UTC), ``requests``, and the mean (``usual``)
    and standard deviation (``deviation``) of the client's requests in each hour
    before, silent hours included. An hour counts if its requests exceed the mean
    by more than ``deviations`` standard deviations and are at least
    ``least_requests``. The first ``hours`` of the logs only serve as baseline.

    Requests are summed up per client and hour map-side. What is then ordered
    per client grows with the days the logs span, not with the client's requests.
    """
    shared_dir(parsed.sparkSession)
    hour = F.floor(F.unix_seconds("event_time") / 3_600)
    hourly = _timed_requests(parsed).groupBy("ip", hour.alias("hour")).agg(F.count(F.lit(1)).alias("requests")).checkpoint()
    start = hourly.agg(F.min("hour")).first()[0] or 0
    before = Window.partitionBy("ip").orderBy("hour").rangeBetween(-hours, -1)
    number = F.col("requests").cast("double")
    total, squares = (F.coalesce(F.sum(n).over(before), F.lit(0.0)) for n in (number, number * number))
    return (hourly.select("ip", "hour", "requests", total.alias("total"), squares.alias("squares")).where(F.col("hour") >= start + hours)
            .select("ip", F.timestamp_seconds(F.col("hour") * 3_600).alias("starts_at"), "requests", (F.col("total") / hours).alias("usual"),
                    (F.sqrt(F.greatest(F.col("squares") * hours - F.col("total") * F.col("total"), F.lit(0.0))) / hours).alias("deviation"))
            .where((F.col("requests") >= least_requests) & (F.col("requests") > F.col("usual") + deviations * F.col("deviation"))))
