"""Saved key-value gateway responses to typed visit records.

A response sequence is stored as rows (key_prefix, seq, body).  The body's
``result.value`` holds fields joined by ``|@|``; a body without a result ends
the sequence, and rows after it are ignored.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field layouts of the gateway feeds, in delivered order, with the integer fields.
DETAIL_FIELDS = ["gw_id", "company_name", "company_address", "visit_date", "hour", "pv",
                 "device_type", "describe_1", "describe_2", "website_type"]
DETAIL_INTS = ("hour", "pv")
SUMMARY_FIELDS = ["gw_id", "company_name", "visit_date", "pv_sum", "month_pv_sum", "company_address"]
SUMMARY_INTS = ("pv_sum", "month_pv_sum")
FIELD_SEPARATOR = "|@|"


def kind_of(key_prefix: Column) -> Column:
    """The feed kind: the second '_' token of the key prefix."""
    return F.get(F.split(key_prefix, "_", -1), 1)


def day_of(key_prefix: Column) -> Column:
    """The day token: the third '_' token of the key prefix."""
    return F.get(F.split(key_prefix, "_", -1), 2)


def int_field(text: Column) -> Column:
    """The text before the first '.' as int; NULL when that is not an integer."""
    return F.substring_index(text, ".", 1).try_cast("int")


def live_responses(responses: DataFrame) -> DataFrame:
    """Rows before the first response without a result, per key prefix.

    The stop position is one aggregate row per prefix; joining it back lets
    Spark split a prefix with very many rows (adaptive skew handling) instead of
    sorting one prefix's rows in a single task.
    """
    result = F.get_json_object(F.col("body"), "$.result")
    stops = (responses.groupBy("key_prefix")
             .agg(F.min(F.when(result.isNull(), F.col("seq"))).alias("_stop")))
    j = responses.join(stops, "key_prefix", "inner")
    return j.where(F.col("_stop").isNull() | (F.col("seq") < F.col("_stop"))).drop("_stop")


def decode_records(responses: DataFrame, fields: list[str], int_fields=()) -> DataFrame:
    """(key_prefix, seq, typed fields) of the live responses; repeats stay."""
    value = F.get_json_object(F.col("body"), "$.result.value")
    parts = F.split(value, re.escape(FIELD_SEPARATOR), -1)
    cols = []
    for i, name in enumerate(fields):
        raw = F.get(parts, i)
        cols.append((int_field(raw) if name in int_fields else raw).alias(name))
    return live_responses(responses).select("key_prefix", "seq", *cols)


def decode_gateway_records(responses: DataFrame, kind: str = "day") -> DataFrame:
    """Visit records of one detail feed kind (day, hostday or week)."""
    rows = responses.where(kind_of(F.col("key_prefix")) == kind)
    return decode_records(rows, DETAIL_FIELDS, DETAIL_INTS)


def gateway_summary(responses: DataFrame, day: str) -> DataFrame:
    """Summary records saved for one day, stamped with that day."""
    rows = responses.where((kind_of(F.col("key_prefix")) == "summary") & (day_of(F.col("key_prefix")) == day))
    return decode_records(rows, SUMMARY_FIELDS, SUMMARY_INTS).drop("key_prefix", "seq").withColumn("day", F.lit(day))
