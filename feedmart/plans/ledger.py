"""Run-ledger jobs: pending work, arrivals, outcomes and the freshness monitor."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import profiles as P
from ..operators import ledger as L
from ..session import checkpoint_root
from ..sinks import read_latest, rewrite_table
from ..sources.tables import Tables

DEFAULT_NOW = datetime(2024, 3, 15, 12, 0, tzinfo=timezone.utc)


def ledger_with_arrivals(spark: SparkSession, data_dir: str, out_dir: str, raw: DataFrame, sources: list[str],
                         load_day: str, now: datetime, feedback_type: str, ledger: DataFrame | None = None) -> DataFrame:
    """The whole run ledger after recording a load day's arrivals for one target.

    Starts from ``ledger``, or else from the newest version below ``out_dir``, or else from the table of the data folder.
    """
    if ledger is None:
        ledger = read_latest(spark, f"{out_dir}/run_ledger")
    if ledger is None:
        ledger = Tables(spark, data_dir)("run_ledger")
    in_scope = (F.col("load_day") == load_day) & (F.col("feedback_type") == feedback_type)
    registered = L.register_arrivals(ledger, raw, sources, load_day, now, feedback_type)
    checkpoint_root(spark)
    return (ledger.where(~in_scope).unionByName(registered, allowMissingColumns=True)
            .select(*ledger.columns).checkpoint())


def pending_partitions(spark: SparkSession, data_dir: str, load_day: str = "20240315",
                       feedback_type: str = "tag_result", force: bool = False) -> DataFrame:
    """Plain-feed partitions of a load day not yet calculated for a target."""
    t = Tables(spark, data_dir)
    parts = t("tag_feed").where(F.col("load_day") == load_day)
    return L.pending_partitions(parts, t("run_ledger"), feedback_type, force)


def register_arrivals(spark: SparkSession, data_dir: str, load_day: str = "20240315",
                      now: datetime = DEFAULT_NOW) -> DataFrame:
    """The ledger rows of a load day after recording the plain feed's arrivals."""
    t = Tables(spark, data_dir)
    registered = L.register_arrivals(t("run_ledger"), t("tag_feed"), P.sources_of(P.PLAIN), load_day, now)
    return registered.drop("cal_first_time", "cal_last_time", "warn_mail_last_time")


def record_outcomes(spark: SparkSession, data_dir: str, load_day: str = "20240315",
                    feedback_type: str = "tag_result", now: datetime = DEFAULT_NOW) -> DataFrame:
    """The ledger after a tag-resolution run of a load day.

    The run looks at every pending plain-feed partition of the day, calculates
    them, and writes an output partition for each (empty ones included).
    """
    t = Tables(spark, data_dir)
    pending = pending_partitions(spark, data_dir, load_day, feedback_type)
    return L.record_outcomes(t("run_ledger"), pending, pending, pending, feedback_type, now)


def reopen_lost_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partitions whose output is gone or never appeared, according to the log of runs."""
    return L.lost_partitions(record_outcomes(spark, data_dir), Tables(spark, data_dir)("run_log"))


def run_reopen_lost_partitions(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Reopen lost partitions in the ledger below ``out_dir`` and return them."""
    ledger = read_latest(spark, f"{out_dir}/run_ledger")
    if ledger is None:
        ledger = record_outcomes(spark, data_dir)
    checkpoint_root(spark)
    lost = L.lost_partitions(ledger, Tables(spark, data_dir)("run_log")).checkpoint()
    rewrite_table(L.reopen(ledger, lost), f"{out_dir}/run_ledger")
    return lost


def missing_source_alerts(spark: SparkSession, data_dir: str, day: str = "20240315",
                          now: datetime = DEFAULT_NOW) -> DataFrame:
    """Sources overdue beyond their allowed delay, not yet alerted."""
    return L.missing_source_alerts(Tables(spark, data_dir)("run_ledger"), day, now)


def missing_result_alerts(spark: SparkSession, data_dir: str, day: str = "20240315",
                          now: datetime = DEFAULT_NOW, hours: int = 6) -> DataFrame:
    """Arrived partitions whose output is overdue, not yet alerted."""
    return L.missing_result_alerts(Tables(spark, data_dir)("run_ledger"), day, now, hours)


def suppress_delivered(spark: SparkSession, data_dir: str, day: str = "20240315",
                       now: datetime = DEFAULT_NOW, enabled: bool = True) -> DataFrame:
    """Missing-source alerts without those whose data day arrived under another load day."""
    ledger = Tables(spark, data_dir)("run_ledger")
    return L.suppress_delivered(L.missing_source_alerts(ledger, day, now), ledger, day, enabled)


def freshness_report(spark: SparkSession, data_dir: str, day: str = "20240315",
                     now: datetime = DEFAULT_NOW) -> DataFrame:
    """Overdue sources and overdue outputs."""
    return L.freshness_alerts(Tables(spark, data_dir)("run_ledger"), day, now)


def mark_alerted(spark: SparkSession, data_dir: str, day: str = "20240315",
                 now: datetime = DEFAULT_NOW) -> DataFrame:
    """Every ledger row, with the alert time stamped on the rows just reported."""
    ledger = Tables(spark, data_dir)("run_ledger")
    marked = L.mark_alerted(ledger, L.freshness_alerts(ledger, day, now), now)
    return marked.select("load_day", "source", "model_type", "day", "feedback_type", "dst_table", "row_type",
                         "warn_mail_last_time", "create_time")


def expire_ledger(spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW, hours: int = 720) -> DataFrame:
    """Ledger rows within the retention period."""
    return L.expire_ledger(Tables(spark, data_dir)("run_ledger"), now, hours)


def run_freshness_report(spark: SparkSession, ledger: DataFrame, ledger_root: str, day: str,
                         now: datetime, hours: int = 6, retention_hours: int = 720) -> tuple[DataFrame, str]:
    """The hourly monitor with its ledger writes.

    Returns the alerts (materialised once) and the path of the new ledger
    version: alerted rows are stamped and rows older than the retention
    period are dropped.
    """
    alerts = L.freshness_alerts(ledger, day, now, hours).cache()
    alerts.count()
    updated = L.expire_ledger(L.mark_alerted(ledger, alerts, now), now, retention_hours)
    return alerts, rewrite_table(updated, ledger_root)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SRC_ALERTS = """
SELECT load_day, source, model_type, day, feedback_type, dst_table, create_time FROM run_ledger
WHERE row_type = 0 AND load_day BETWEEN '20240313' AND '20240315'
  AND src_discover_time IS NULL AND warn_mail_last_time IS NULL
  AND TIMESTAMPTZ '2024-03-15 12:00:00+00' - create_time > to_hours(
      CASE WHEN source IN ('hebei_mobile', 'telecom') THEN 24
           WHEN source IN ('unicom', 'henan_mobile', 'shandong_mobile', 'jiangsu_mobile', 'guangdong_mobile',
                           'sichuan_mobile', 'anhui_mobile', 'tianjin_mobile', 'zhejiang_mobile') THEN 18
           ELSE 30 END)"""

_RES_ALERTS = """
SELECT load_day, source, model_type, day, feedback_type, dst_table, create_time FROM run_ledger
WHERE row_type = 1 AND load_day BETWEEN '20240313' AND '20240315' AND succeeded = 0
  AND warn_mail_last_time IS NULL
  AND TIMESTAMPTZ '2024-03-15 12:00:00+00' - coalesce(src_discover_time, create_time) > to_hours(6)"""

_SUPPRESSED = """
SELECT a.* FROM (""" + _SRC_ALERTS + """) a
WHERE NOT EXISTS (
  SELECT 1 FROM run_ledger r
  WHERE r.row_type = 1 AND r.succeeded = 1 AND r.load_day BETWEEN '20240313' AND '20240315' AND r.source = a.source
    AND r.day = strftime(strptime(a.load_day, '%Y%m%d') - to_days(
          CASE WHEN a.source IN ('unicom', 'henan_mobile', 'shandong_mobile', 'anhui_mobile', 'zhejiang_mobile') THEN 1
               WHEN a.source IN ('hebei_mobile', 'tianjin_mobile', 'telecom') THEN 2 ELSE 0 END), '%Y%m%d'))"""

# Sources overdue on 2024-03-15 at noon UTC.
MISSING_SOURCE_ALERTS_SQL = _SRC_ALERTS
# Outputs overdue on 2024-03-15 at noon UTC.
MISSING_RESULT_ALERTS_SQL = _RES_ALERTS
# Overdue sources without those delivered under another load day.
SUPPRESS_DELIVERED_SQL = _SUPPRESSED
# Both alert kinds.
FRESHNESS_REPORT_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'source' AS kind, * FROM (""" + _SUPPRESSED + """) s
  UNION ALL
  SELECT 'result' AS kind, * FROM (""" + _RES_ALERTS + """) r)"""

# The ledger with alert times stamped.
MARK_ALERTED_SQL = """
WITH a AS (""" + FRESHNESS_REPORT_SQL + """)
SELECT l.load_day, l.source, l.model_type, l.day, l.feedback_type, l.dst_table, l.row_type,
       CASE WHEN EXISTS (SELECT 1 FROM a WHERE a.load_day = l.load_day AND a.source = l.source
                           AND a.model_type = l.model_type AND a.day = l.day AND a.feedback_type = l.feedback_type
                           AND a.dst_table = l.dst_table
                           AND l.row_type = CASE WHEN a.kind = 'source' THEN 0 ELSE 1 END)
            THEN TIMESTAMPTZ '2024-03-15 12:00:00+00' ELSE l.warn_mail_last_time END AS warn_mail_last_time,
       l.create_time
FROM run_ledger l"""

# Ledger rows within 720 hours of 2024-03-15 noon UTC.
EXPIRE_LEDGER_SQL = """
SELECT * FROM run_ledger WHERE create_time >= TIMESTAMPTZ '2024-03-15 12:00:00+00' - to_hours(720)"""

# Not-yet-calculated plain-feed partitions of 2024-03-15.
PENDING_PARTITIONS_SQL = """
SELECT DISTINCT load_day, source, model_type, day FROM tag_feed f
WHERE load_day = '20240315' AND NOT EXISTS (
  SELECT 1 FROM run_ledger r WHERE r.row_type = 1 AND r.feedback_type = 'tag_result' AND r.calculated = 1
    AND r.load_day = f.load_day AND r.source = f.source AND r.model_type = f.model_type AND r.day = f.day)"""
