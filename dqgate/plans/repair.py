"""Second chance for quarantined messages: mend what is safe to mend, check again, release what passes."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqgate.operators.annotate import INVALID, VALID, check_rows, flag_names
from dqgate.plans.jobs import MESSAGE_KEYS, RECORD_FIELDS, table
from dqgate.rules import Suite
from dqgate.sources.layers import shared_folder, write_layer
from dqgate.sources.messages import JSON_OPTIONS, payload_text
from dqgate.sources.suites import shipped_suite
from dqgate.streaming.gate import decode_stream

#: Roles that a role may be respelt to.
ROLES = ("Admin", "User", "Dev", "Manager", "Analyst")

_SENT = T.StructType([T.StructField("age", T.VariantType()), T.StructField("salary", T.VariantType())])


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _spelt_number(member: Column, pattern: str, kind: str, otherwise: Column) -> Column:
    """The number spelt by a member that was sent as a string, else the decoded value."""
    text = F.when(F.schema_of_variant(member) == "STRING", F.trim(member.cast("string")))
    number = F.when(text.rlike(pattern), text.try_cast(kind))
    return F.coalesce(number, otherwise)


def repairs(sent: Column) -> dict[str, Column]:
    """Repaired fields of a decoded record, by name; ``sent`` holds age and salary as they were sent."""
    role = F.trim("role")
    respelt = F.coalesce(*(F.when(_ascii_lower(role) == r.lower(), F.lit(r)) for r in ROLES), role)
    return {"age": _spelt_number(sent["age"], r"\A-?[0-9]+\z", "int", F.col("age")), "email": F.trim("email"), "role": respelt,
            "salary": _spelt_number(sent["salary"], r"\A-?[0-9]+(\.[0-9]+)?\z", "double", F.col("salary"))}


def repaired(messages: DataFrame, suite: Suite) -> DataFrame:
    """Messages that fail the suite's row rules, with their repaired records checked by the same rules.

    Columns: the message keys, ``raw_value``, the repaired record, ``process_date``, ``repaired_fields``, the flags, score
    and status of the repaired record, and ``failed_rules``, the places of the rules that it still fails.
    """
    rules = suite.row_rules
    rows = check_rows(decode_stream(messages, keep=(*MESSAGE_KEYS, "value")), rules, stamp=False)
    rows = rows.where(F.col("status") == INVALID).drop(*flag_names(rules), "score", "status")
    rows = rows.withColumn("_sent", F.from_json(payload_text(F.col("value")), _SENT, JSON_OPTIONS))
    mended = repairs(F.col("_sent"))
    rows = rows.withColumns({f"_new_{name}": value for name, value in mended.items()})
    changed = F.array_compact(F.array(*(
        F.when(~F.col(f"_new_{n}").eqNullSafe(F.col(n)), F.lit(n)) for n in sorted(mended))))
    record = [F.col(f"_new_{n}").alias(n) if n in mended else F.col(n) for n in RECORD_FIELDS]
    rows = rows.select(*MESSAGE_KEYS, "raw_value", *record, "process_date", changed.alias("repaired_fields"))
    failed = F.array_compact(F.array(*(
        F.when(~F.coalesce(F.col(f), F.lit(False)), F.lit(i)) for i, f in enumerate(flag_names(rules)))))
    return check_rows(rows, rules, stamp=False).withColumn("failed_rules", failed)


def repair_quarantine(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Quarantined profile messages with their repairs; repaired records that pass are appended to silver.

    The others stay in quarantine with their raw payload and the rules they fail.
    """
    out = out_dir or shared_folder(spark, "repair")
    suite = shipped_suite()
    tried = f"{out}/repairs"
    repaired(table(spark, base, "profile_messages"), suite).write.parquet(tried)
    rows = spark.read.parquet(tried)
    passed = F.col("status") == VALID
    write_layer(rows.where(passed).select(*RECORD_FIELDS, "score", "status", "process_date"), f"{out}/silver")
    write_layer(rows.where(~passed).drop("repaired_fields"), f"{out}/quarantine")
    return rows.select(*MESSAGE_KEYS, "id", "age", "role", "salary", "email", "repaired_fields", "failed_rules",
                       passed.alias("released"))
