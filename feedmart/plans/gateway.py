"""Gateway jobs: decoding saved responses and the daily visits load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sinks import append_day
from ..sources import gateway as G
from ..sources.tables import Tables


def decode_gateway_records(spark: SparkSession, data_dir: str, kind: str = "day") -> DataFrame:
    """Typed visit records of one detail kind, each sequence cut at its first empty result."""
    return G.decode_gateway_records(Tables(spark, data_dir)("gateway_responses"), kind)


def load_gateway_visits(spark: SparkSession, data_dir: str, day: str = "20240301") -> DataFrame:
    """The summary records of one day, as appended to the visits table."""
    return G.gateway_summary(Tables(spark, data_dir)("gateway_responses"), day)


def run_load_gateway_visits(spark: SparkSession, data_dir: str, table_root: str, day: str = "20240301") -> str:
    """Appends one day's summary records under ``day=<day>``; no rows is an error."""
    return append_day(load_gateway_visits(spark, data_dir, day), table_root, day)


_DECODE = """
WITH r AS (SELECT *, json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.result') AS res
           FROM gateway_responses WHERE split_part(key_prefix, '_', 2) = '{kind}' {extra}),
s AS (SELECT key_prefix, min(CASE WHEN res IS NULL THEN seq END) AS stop FROM r GROUP BY key_prefix),
v AS (SELECT r.key_prefix, r.seq,
             string_split(json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.result.value'), '|@|') AS f
      FROM r JOIN s USING (key_prefix) WHERE s.stop IS NULL OR r.seq < s.stop)"""


def _int(expr: str) -> str:
    return f"TRY_CAST(split_part({expr}, '.', 1) AS INTEGER)"


# Records of the 'day' kind.
DECODE_GATEWAY_RECORDS_SQL = _DECODE.format(kind="day", extra="") + f"""
SELECT key_prefix, seq, f[1] AS gw_id, f[2] AS company_name, f[3] AS company_address, f[4] AS visit_date,
       {_int('f[5]')} AS hour, {_int('f[6]')} AS pv, f[7] AS device_type, f[8] AS describe_1, f[9] AS describe_2,
       f[10] AS website_type
FROM v"""

# Summary records of 2024-03-01.
LOAD_GATEWAY_VISITS_SQL = _DECODE.format(kind="summary", extra="AND split_part(key_prefix, '_', 3) = '20240301'") + f"""
SELECT f[1] AS gw_id, f[2] AS company_name, f[3] AS visit_date, {_int('f[4]')} AS pv_sum,
       {_int('f[5]')} AS month_pv_sum, f[6] AS company_address, '20240301' AS day
FROM v"""
