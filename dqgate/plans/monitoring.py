"""Jobs that watch the feed and its tables: lost messages, payload members, drift, and the effect of an edited suite.

Each job takes a Spark session and the folder that holds the tables, as in
:mod:`dqgate.plans.jobs`.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dqgate.functions.row_rules import all_of, row_flag
from dqgate.functions.tasks import ship_by_value
from dqgate.operators.annotate import status_expr
from dqgate.plans.jobs import RECORD_FIELDS, table
from dqgate.rules import Suite, make_suite
from dqgate.sources.suites import shipped_suite

#: Offsets of a partition that one task may get; longer runs are put together from such blocks.
OFFSET_BLOCK = 1 << 20

_LOG = ("topic", "kafka_partition")


def offset_runs(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Unbroken runs of offsets in each topic partition, with repeats and the offsets missing before each.

    A busy partition is cut into blocks of offsets; only the runs of the blocks, not their messages, meet in one task.
    """
    slim = messages.select(*_LOG, "kafka_offset", F.floor(F.col("kafka_offset") / block).alias("block"))
    offsets = slim.repartition(*_LOG, "block").groupBy(*_LOG, "block", "kafka_offset").agg(F.count(F.lit(1)).alias("n"))
    place = F.row_number().over(Window.partitionBy(*_LOG, "block").orderBy("kafka_offset"))
    parts = offsets.withColumn("run", F.col("kafka_offset") - place).groupBy(*_LOG, "block", "run").agg(
        F.min("kafka_offset").alias("first"), F.max("kafka_offset").alias("last"), F.sum("n").alias("n"))
    in_order = Window.partitionBy(*_LOG).orderBy("first")
    gap = F.col("first") - F.lag("last").over(in_order) - 1
    joined = parts.withColumn("gap", F.coalesce(gap, F.lit(0))).withColumn(
        "run", F.sum((F.col("gap") > 0).cast("bigint")).over(in_order))
    runs = joined.groupBy(*_LOG, "run").agg(
        F.min("first").alias("first_offset"), F.max("last").alias("last_offset"), F.sum("n").alias("row_count"),
        F.max("gap").alias("missing_before"))
    distinct = F.col("last_offset") - F.col("first_offset") + 1
    return runs.select(*_LOG, "first_offset", "last_offset", "row_count",
                       (F.col("row_count") - distinct).alias("repeat_count"), "missing_before")


def message_loss_audit(spark: SparkSession, base: str) -> DataFrame:
    """Runs of offsets over both message dumps: a topic partition without loss has one."""
    dumps = [table(spark, base, name).select(*_LOG, "kafka_offset") for name in ("profile_messages", "profile_messages_next")]
    return offset_runs(dumps[0].unionByName(dumps[1]))


# DuckDB: islands of consecutive offsets.
MESSAGE_LOSS_AUDIT_SQL = """
WITH o AS (SELECT topic, kafka_partition, kafka_offset, count(*) AS n
           FROM (SELECT topic, kafka_partition, kafka_offset FROM profile_messages UNION ALL
                 SELECT topic, kafka_partition, kafka_offset FROM profile_messages_next) GROUP BY ALL),
i AS (SELECT *, kafka_offset - row_number() OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS run FROM o),
r AS (SELECT topic, kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
             CAST(sum(n) AS BIGINT) AS row_count, CAST(sum(n) - count(*) AS BIGINT) AS repeat_count
      FROM i GROUP BY topic, kafka_partition, run)
SELECT *, coalesce(first_offset - lag(last_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY first_offset) - 1, 0)
          AS missing_before FROM r
"""


# --------------------------------------------------------------------------- drift


def utc_day(instant: str) -> Column:
    """Day of an instant in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def _value_range(number: Column, text: Column) -> Column:
    """A number's range, higher for higher numbers and about 1.6% wide; texts are only spread."""
    size = F.floor(F.signum(number) * F.log1p(F.abs(number)) * 64)
    return F.when(number.isNull(), F.pmod(F.xxhash64(text), F.lit(1024))).when(
        F.isnan(number), F.lit((1 << 63) - 1)).otherwise(size)  # NaN comes last


def drift_by_day(rows: DataFrame, day: Column, numbers: tuple[str, ...], texts: tuple[str, ...]) -> DataFrame:
    """Distance from 0 to 1 between each day's values and those of the latest earlier day, per column.

    Numbers: the largest difference between the two days' shares of values up to any x (Kolmogorov-Smirnov). Texts: half
    the sum of differences between the shares of each text. Values are counted before days meet, so a day costs as many
    rows as it has different values; running counts add up within ranges of values, so no task takes a whole day. NULL
    when either day has no value. Rows without a day are left out.
    """
    columns = (*numbers, *texts)
    dated = rows.select(day.alias("day"), *columns).where("day IS NOT NULL")
    days = dated.groupBy("day").agg(F.count(F.lit(1)).alias("rows"), F.array(*(F.count(c) for c in columns)).alias("present"))
    in_order = Window.orderBy("day")  # one row for each day
    days = days.select("*", F.lag("present").over(in_order).alias("before"), F.lead("day").over(in_order).alias("next"))
    none = F.lit(None)
    cells = [F.struct(F.lit(i).alias("col"), (F.col(c) if c in numbers else none).cast("double").alias("number"),
                      (F.col(c) if c in texts else none).cast("string").alias("text")) for i, c in enumerate(columns)]
    values = dated.select("day", F.inline(F.array(*cells))).where("number IS NOT NULL OR text IS NOT NULL").groupBy(
        "day", "col", "number", "text").agg(F.count(F.lit(1)).alias("n"))
    zero = F.lit(0).cast("bigint")
    met = values.join(days.select("day", "next"), "day").select("col", "number", "text", F.inline(F.array(
        F.struct("day", F.col("n").alias("now"), zero.alias("then")),
        F.struct(F.col("next").alias("day"), zero.alias("now"), F.col("n").alias("then"))))).where("day IS NOT NULL")
    met = met.groupBy("day", "col", "number", "text").agg(F.sum("now").alias("now"), F.sum("then").alias("then"))
    met = met.withColumn("range", _value_range(F.col("number"), F.col("text")))
    lower = Window.partitionBy("day", "col").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = met.groupBy("day", "col", "range").agg(F.sum("now").alias("now"), F.sum("then").alias("then")).select(
        "day", "col", "range", *(F.coalesce(F.sum(c).over(lower), F.lit(0)).alias(f"{c}_below") for c in ("now", "then")))
    upto = Window.partitionBy("day", "col", "range").orderBy("number", "text").rowsBetween(Window.unboundedPreceding, 0)
    named = days.where("before IS NOT NULL").select("day", "rows", F.posexplode("present").alias("col", "n_now"), "before")
    named = named.select("day", "rows", "col", "n_now", F.col("before")[F.col("col")].alias("n_then"))
    summed = met.join(ranges, ["day", "col", "range"]).select(
        "*", *((F.col(f"{c}_below") + F.sum(c).over(upto)).alias(f"{c}_upto") for c in ("now", "then")))
    gaps = summed.join(named.select("day", "col", "n_now", "n_then"), ["day", "col"]).groupBy("day", "col").agg(
        F.max(F.abs(F.try_divide("now_upto", "n_now") - F.try_divide("then_upto", "n_then"))).alias("largest"),
        (F.sum(F.abs(F.try_divide("now", "n_now") - F.try_divide("then", "n_then"))) / 2).alias("half"))
    drift = F.when(F.col("col") < len(numbers), F.col("largest")).otherwise(F.col("half"))
    return named.join(gaps, ["day", "col"], "left").select(
        "day", F.array(*map(F.lit, columns))[F.col("col")].alias("column_name"), F.col("rows").alias("row_count"),
        ((F.col("rows") - F.col("n_now")) / F.col("rows")).alias("null_share"), drift.alias("drift"))


def daily_drift(spark: SparkSession, base: str) -> DataFrame:
    """How far each landing day's ages, salaries and roles moved from the day before."""
    records = table(spark, base, "profile_records")
    return drift_by_day(records, utc_day("landed_at"), ("age", "salary"), ("role",)).withColumnRenamed("day", "landed_day")


# --------------------------------------------------------------------------- an edited suite

#: A tighter suite for the landed records, as a candidate to replace the shipped row rules.
TIGHTER_SUITE = make_suite("profile_core", [
    {"type": "expect_column_values_to_not_be_null", "column": "id"},
    {"type": "expect_column_values_to_be_between", "column": "age", "kwargs": {"min_value": 16, "max_value": 100}},
    {"type": "expect_column_values_to_be_in_set", "column": "role",
     "kwargs": {"value_set": ["Admin", "User", "Dev", "Manager", "Analyst"]}},
    {"type": "expect_column_values_to_be_between", "column": "salary", "kwargs": {"min_value": 0, "max_value": 500000}},
    {"type": "expect_column_values_to_match_regex", "column": "email",
     "kwargs": {"regex": r"^[A-Za-z0-9._+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+$"}},
])


def suite_changes(rows: DataFrame, old: Suite, new: Suite) -> DataFrame:
    """Rows by their status under two suites' row rules and the columns whose rules pass under one suite only."""
    flags = [[row_flag(r, rows.schema) for r in suite.row_rules] for suite in (old, new)]
    columns = sorted({r.column for suite in (old, new) for r in suite.row_rules if r.column})

    def passes(suite: Suite, found: list[Column], column: str) -> Column:
        own = [f for r, f in zip(suite.row_rules, found) if r.column == column]
        return F.coalesce(all_of(own), F.lit(False)) if own else F.lit(True)

    changed = F.array_compact(F.array(*(
        F.when(passes(old, flags[0], c) != passes(new, flags[1], c), F.lit(c)) for c in columns)))
    return rows.select(status_expr(flags[0]).alias("old_status"), status_expr(flags[1]).alias("new_status"),
                       changed.alias("changed_columns")).groupBy("old_status", "new_status", "changed_columns").agg(
        F.count(F.lit(1)).alias("row_count"))


def suite_change_impact(spark: SparkSession, base: str) -> DataFrame:
    """Landed records that would change status if the tighter suite replaced the shipped one."""
    return suite_changes(table(spark, base, "profile_records"), shipped_suite(), TIGHTER_SUITE)


# --------------------------------------------------------------------------- payload members


class _Number(str):
    """A number literal of a payload."""


def _not_json(text: str):
    raise ValueError(f"{text} is not JSON")


def payload_reader() -> json.JSONDecoder:
    """A decoder that keeps repeated members and tells numbers by their literals; made in each task."""
    return json.JSONDecoder(object_pairs_hook=lambda pairs: ("object", pairs), parse_int=_Number, parse_float=_Number,
                            parse_constant=_not_json)


def payload_members(value: bytes | None, reader: json.JSONDecoder) -> set[tuple[str, str]]:
    """Paths and JSON types in a payload; text after a complete object is ignored."""
    try:
        text = (value or b"").decode("utf-8").lstrip(" \t\r\n")
        root, end = reader.raw_decode(text)
        if not isinstance(root, tuple) and text[end:].strip(" \t\r\n"):
            raise ValueError("text after the payload")
    except (ValueError, RecursionError):
        return {("$", "unreadable")}
    found, open_ = set(), [("$", root)]
    while open_:
        path, item = open_.pop()
        if isinstance(item, tuple):
            found.add((path, "object"))
            open_ += [(f"{path}.{name}", member) for name, member in item[1]]
        elif isinstance(item, list):
            found.add((path, "array"))
            open_ += [(f"{path}[]", member) for member in item]
        elif isinstance(item, _Number):
            found.add((path, "integer" if item.lstrip("-").isdigit() else "number"))
        else:
            found.add((path, "null" if item is None else "boolean" if isinstance(item, bool) else "string"))
    return found


def members_sent(messages: DataFrame, declared: list[str]) -> DataFrame:
    """Every member and JSON type in the payloads, how many messages have it, and when it was first and last sent."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = payload_reader()
        for batch in batches:
            seen: dict[tuple[str, str], list] = {}
            for value, at in zip(*(c.to_pylist() for c in batch.columns)):
                for key in payload_members(value, reader):
                    entry = seen.setdefault(key, [0, at, at])
                    entry[0] += 1
                    if at is not None:
                        entry[1:] = min(at, entry[1] or at), max(at, entry[2] or at)
            rows = [(path.encode("utf-8", "replace").decode(), kind, *entry) for (path, kind), entry in seen.items()]
            kinds = (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                                             ["path", "json_type", "n", "first", "last"])

    ship_by_value()
    slim = messages.select(F.col("value").cast("binary"), F.unix_micros("msg_ts").alias("at"))
    found = slim.mapInArrow(count, "path string, json_type string, n long, first long, last long")
    return found.groupBy("path", "json_type").agg(
        F.sum("n").alias("row_count"), F.timestamp_micros(F.min("first")).alias("first_ts"),
        F.timestamp_micros(F.max("last")).alias("last_ts")).withColumn(
        "declared", F.col("path").isin(*(f"$.{name}" for name in declared)))


def payload_inventory(spark: SparkSession, base: str) -> DataFrame:
    """What producers send in the profile messages, undeclared members included."""
    return members_sent(table(spark, base, "profile_messages"), RECORD_FIELDS)
