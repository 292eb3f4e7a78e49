"""Run ledger: pending work, arrivals, outcomes, freshness alerts and retention.

The ledger has one row per source and load day (row_type 0) and one per raw
partition found (row_type 1).  Every operation is a DataFrame transformation
that returns the new ledger (or a slice of it); storing it is the caller's
choice (see ``sinks.rewrite_table``).  Clocks are parameters.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import profiles as P
from ..functions.dates import instant, shift_day
from .joins import null_safe_join

LEDGER_KEY = ["load_day", "source", "model_type", "day", "src_db", "src_table", "dst_db", "dst_table", "row_type"]
ALERT_COLUMNS = ["load_day", "source", "model_type", "day", "feedback_type", "dst_table", "create_time"]


def pending_partitions(partitions: DataFrame, ledger: DataFrame, feedback_type: str,
                       force: bool = False) -> DataFrame:
    """Raw partitions not yet calculated for a target, or all when forced.

    A partition without a model type is never taken as calculated.
    """
    cands = partitions.select(*P.K).distinct()
    if force:
        return cands
    done = ledger.where((F.col("row_type") == 1) & (F.col("feedback_type") == feedback_type)
                        & (F.col("calculated") == 1)).select(*P.K)
    return cands.join(done, P.K, "left_anti")


def register_arrivals(ledger: DataFrame, raw_partitions: DataFrame, expected_sources: list[str],
                      load_day: str, now: datetime, feedback_type: str = "tag_result",
                      src_db: str = "raw_db", dst_db: str = "mart_db",
                      dst_table: str = "device_tag_result") -> DataFrame:
    """The ledger rows of one load day and target after recording arrivals.

    A source row (row_type 0) is added for every expected source on the first
    attempt, and a partition row (row_type 1) for each new raw partition.
    Discovery times are set once; known partitions only get a new stat_version.
    All other columns of the ledger are carried through.
    """
    spark = ledger.sparkSession
    t = instant(now)
    scope = ledger.where((F.col("load_day") == load_day) & (F.col("feedback_type") == feedback_type))
    found = raw_partitions.where(F.col("load_day") == load_day).select("source", "model_type", "day").distinct()
    with_rows = found.select("source").distinct().withColumn("_has", F.lit(True))

    def new_rows(keys: DataFrame, row_type: int, discovered) -> DataFrame:
        return keys.select(
            F.lit(load_day).alias("load_day"), "source", "model_type", "day",
            F.lit(src_db).alias("src_db"), F.concat(F.lit("raw_"), F.col("source")).alias("src_table"),
            F.lit(dst_db).alias("dst_db"), F.lit(dst_table).alias("dst_table"),
            F.lit(feedback_type).alias("feedback_type"), F.lit(row_type).alias("row_type"),
            F.lit(0).alias("calculated"), F.lit(0).alias("succeeded"),
            F.lit(0).cast("bigint").alias("cal_count"), F.lit(0).cast("bigint").alias("reentry"),
            discovered.alias("src_discover_time"), t.alias("stat_version"),
            t.alias("create_time"), t.alias("update_time"))

    expected = spark.createDataFrame([(s,) for s in expected_sources], "source string")
    have0 = scope.where(F.col("row_type") == 0).select("source").distinct()
    missing0 = (expected.join(have0, "source", "left_anti")
                .join(with_rows, "source", "left")
                .withColumn("model_type", F.lit("")).withColumn("day", F.lit("")))
    add0 = new_rows(missing0, 0, F.when(F.col("_has"), t).otherwise(F.lit(None).cast("timestamp")))

    have1 = scope.where(F.col("row_type") == 1).select("source", "model_type", "day")
    missing1 = found.join(have1, (found["source"].eqNullSafe(have1["source"]))
                          & (found["model_type"].eqNullSafe(have1["model_type"]))
                          & (found["day"].eqNullSafe(have1["day"])), "left_anti")
    add1 = new_rows(missing1, 1, t)

    cols = add0.columns
    marked = null_safe_join(scope.join(with_rows, "source", "left"), found.withColumn("_found", F.lit(True)),
                            ["source", "model_type", "day"], "left")
    discover = (F.col("row_type") == 0) & F.col("src_discover_time").isNull() & F.coalesce(F.col("_has"), F.lit(False))
    refreshed = (F.col("row_type") == 1) & F.coalesce(F.col("_found"), F.lit(False))
    updated = marked.select(
        *[c for c in cols if c not in ("src_discover_time", "stat_version", "update_time")],
        F.when(discover, t).otherwise(F.col("src_discover_time")).alias("src_discover_time"),
        F.when(refreshed, t).otherwise(F.col("stat_version")).alias("stat_version"),
        F.when(discover, t).otherwise(F.col("update_time")).alias("update_time"),
        *[c for c in ledger.columns if c not in cols],
    )
    return updated.unionByName(add0, allowMissingColumns=True).unionByName(add1, allowMissingColumns=True)


def record_outcomes(ledger: DataFrame, seen: DataFrame, ran: DataFrame, written: DataFrame,
                    feedback_type: str, now: datetime) -> DataFrame:
    """The ledger after a run.

    ``seen``: partitions the run looked at (their re-entry count grows by one).
    ``ran``: partitions calculated (calculated = 1, cal_count + 1, first and last
    calculation times).  ``written``: output partitions that now exist, even
    empty ones (succeeded = 1).  All three hold the partition key K.
    """
    t = instant(now)
    scope = (F.col("row_type") == 1) & (F.col("feedback_type") == feedback_type)
    marks = None
    for name, parts in (("_seen", seen), ("_ran", ran), ("_ok", written)):
        one = parts.select(*P.K, *[F.lit(n == name).alias(n) for n in ("_seen", "_ran", "_ok")])
        marks = one if marks is None else marks.unionByName(one)
    flags = marks.groupBy(*P.K).agg(*[F.max(n).alias(n) for n in ("_seen", "_ran", "_ok")])
    j = null_safe_join(ledger, flags, P.K, "left")
    seen_c = scope & F.coalesce(F.col("_seen"), F.lit(False))
    ran_c = scope & F.coalesce(F.col("_ran"), F.lit(False))
    ok_c = scope & F.coalesce(F.col("_ok"), F.lit(False))
    changes = {
        "reentry": F.when(seen_c, F.col("reentry") + 1).otherwise(F.col("reentry")),
        "calculated": F.when(ran_c, F.lit(1)).otherwise(F.col("calculated")),
        "cal_count": F.when(ran_c, F.col("cal_count") + 1).otherwise(F.col("cal_count")),
        "cal_first_time": F.when(ran_c & F.col("cal_first_time").isNull(), t).otherwise(F.col("cal_first_time")),
        "cal_last_time": F.when(ran_c, t).otherwise(F.col("cal_last_time")),
        "succeeded": F.when(ok_c, F.lit(1)).otherwise(F.col("succeeded")),
        "update_time": F.when(seen_c | ran_c | ok_c, t).otherwise(F.col("update_time")),
    }
    return j.select(*[changes[c].alias(c) if c in changes else F.col(c) for c in ledger.columns])


def _window(load_day_col, day: str):
    return (load_day_col >= shift_day(day, -2)) & (load_day_col <= day)


def _older_than(ts_col, now: datetime, hours_col):
    # now - ts strictly more than the given number of hours
    return (F.unix_micros(instant(now)) - F.unix_micros(ts_col)) > hours_col * F.lit(3_600_000_000)


def delay_hours(source_col):
    out = F.lit(P.DEFAULT_DELIVERY_DELAY_HOURS)
    for src, hours in P.DELIVERY_DELAY_HOURS.items():
        out = F.when(source_col == src, F.lit(hours)).otherwise(out)
    return out


def day_offset(source_col):
    out = F.lit(0)
    for src, days in P.DAY_OFFSETS.items():
        out = F.when(source_col == src, F.lit(days)).otherwise(out)
    return out


def missing_source_alerts(ledger: DataFrame, day: str, now: datetime) -> DataFrame:
    """Sources never discovered within their allowed delay, not yet alerted."""
    rows = ledger.where((F.col("row_type") == 0) & _window(F.col("load_day"), day)
                        & F.col("src_discover_time").isNull() & F.col("warn_mail_last_time").isNull()
                        & _older_than(F.col("create_time"), now, delay_hours(F.col("source"))))
    return rows.select(*ALERT_COLUMNS)


def missing_result_alerts(ledger: DataFrame, day: str, now: datetime, hours: int = 6) -> DataFrame:
    """Arrived partitions whose output has not succeeded within ``hours`` of discovery."""
    since = F.coalesce(F.col("src_discover_time"), F.col("create_time"))
    rows = ledger.where((F.col("row_type") == 1) & _window(F.col("load_day"), day)
                        & (F.col("succeeded") == 0) & F.col("warn_mail_last_time").isNull()
                        & _older_than(since, now, F.lit(hours)))
    return rows.select(*ALERT_COLUMNS)


def suppress_delivered(alerts: DataFrame, ledger: DataFrame, day: str, enabled: bool = True) -> DataFrame:
    """Drop a missing-source alert when the source's expected data day succeeded
    under any load day of the look-back window."""
    if not enabled:
        return alerts
    expected_day = F.date_format(F.date_sub(F.to_date(F.col("load_day"), "yyyyMMdd"), day_offset(F.col("source"))),
                                 "yyyyMMdd")
    delivered = (ledger.where((F.col("row_type") == 1) & (F.col("succeeded") == 1) & _window(F.col("load_day"), day))
                 .select(F.col("source").alias("_s"), F.col("day").alias("_d")).distinct())
    keyed = alerts.withColumn("_expected", expected_day)
    out = keyed.join(delivered, (keyed["source"] == delivered["_s"]) & (keyed["_expected"] == delivered["_d"]),
                     "left_anti")
    return out.drop("_expected")


def freshness_alerts(ledger: DataFrame, day: str, now: datetime, hours: int = 6,
                     suppress: bool = True) -> DataFrame:
    """Overdue sources (kind 'source') and overdue outputs (kind 'result')."""
    src = suppress_delivered(missing_source_alerts(ledger, day, now), ledger, day, suppress)
    res = missing_result_alerts(ledger, day, now, hours)
    return (src.withColumn("kind", F.lit("source")).unionByName(res.withColumn("kind", F.lit("result")))
            .select("kind", *ALERT_COLUMNS).distinct())


def mark_alerted(ledger: DataFrame, alerts: DataFrame, now: datetime) -> DataFrame:
    """Stamp warn_mail_last_time on every ledger row just alerted."""
    keys = ["load_day", "source", "model_type", "day", "feedback_type", "dst_table"]
    hit = (alerts.select(*keys, F.when(F.col("kind") == "source", 0).otherwise(1).alias("row_type"))
           .distinct().withColumn("_alerted", F.lit(True)))
    j = null_safe_join(ledger, hit, keys + ["row_type"], "left")
    stamp = F.when(F.coalesce(F.col("_alerted"), F.lit(False)), instant(now)).otherwise(F.col("warn_mail_last_time"))
    return j.select(*[stamp.alias(c) if c == "warn_mail_last_time" else F.col(c) for c in ledger.columns])


def expire_ledger(ledger: DataFrame, now: datetime, hours: int = 720) -> DataFrame:
    """Ledger rows created no earlier than ``hours`` before now."""
    cutoff = F.unix_micros(instant(now)) - F.lit(hours) * F.lit(3_600_000_000)
    return ledger.where(F.unix_micros(F.col("create_time")) >= cutoff)


def lost_partitions(ledger: DataFrame, run_log: DataFrame) -> DataFrame:
    """Partitions that count as calculated although their latest logged run found no output.

    ``succeeded`` tells whether output had existed before.  Partitions that no logged run saw are left out.
    """
    keys = LEDGER_KEY[:-1]
    latest = run_log.groupBy(*keys).agg(F.max(F.struct("run_at", "log_id", "output_exists")).alias("last"))
    gone = latest.where("last.output_exists = 0").select(*keys, F.col("last.run_at").alias("last_run_at"))
    done = ledger.where("row_type = 1 AND calculated = 1").select(*keys, "succeeded").distinct()
    return null_safe_join(done, gone, keys)


def reopen(ledger: DataFrame, lost: DataFrame) -> DataFrame:
    """The ledger with ``lost`` partitions neither calculated nor succeeded, so that the next run takes them again."""
    keys = LEDGER_KEY[:-1]
    marked = null_safe_join(ledger, lost.select(*keys).distinct().withColumn("_lost", F.lit(True)), keys, "left")
    again = F.col("_lost").isNotNull() & (F.col("row_type") == 1) & (F.col("calculated") == 1)
    return marked.select(*[F.when(again, 0).otherwise(F.col(c)).alias(c) if c in ("calculated", "succeeded") else F.col(c)
                           for c in ledger.columns])
