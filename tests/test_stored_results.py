"""Stored tables survive failed writes, reach the jobs after them, and spare reports the work done before."""

from __future__ import annotations

from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from feedmart import profiles as P
from feedmart.plans import device_tags, landing
from feedmart.plans import ledger as ledger_jobs
from feedmart.operators.ledger import register_arrivals
from feedmart.sinks import overwrite_partitions, read_latest, read_partitioned, upsert_partitions
from feedmart.sources.tables import Tables

SCHEMA = "n int, load_day string, model string"


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_failed_write_keeps_every_partition(spark, scratch_dir):
    path, keys = f"{scratch_dir}/t", ["load_day", "model"]
    first = spark.createDataFrame([(1, "20240101", "a"), (2, "20240101", None), (3, "20240102", "it's")], SCHEMA)
    overwrite_partitions(first, path, keys, [])
    before = rows_of(read_partitioned(spark, path))
    assert before == sorted(map(tuple, first.collect()), key=str)
    names = [{"load_day": d, "model": m} for _, d, m in before]
    broken = first.withColumn("n", F.expr("if(n = 3, raise_error('stopped halfway'), n + 10)").cast("int"))
    with pytest.raises(PySparkException, match="stopped halfway"):
        overwrite_partitions(broken, path, keys, names)
    assert rows_of(read_partitioned(spark, path)) == before
    # Partitions without new rows are emptied, those not named stay.
    overwrite_partitions(first.where("n = 1").withColumn("n", F.lit(9)), path, keys, names[:2] + [{"load_day": "20240105", "model": "x"}])
    assert rows_of(read_partitioned(spark, path)) == [(3, "20240102", "it's"), (9, "20240101", "a")]
    overwrite_partitions(first.where("false"), path, keys, names)
    assert read_partitioned(spark, path).count() == 0


def test_partition_without_model_is_recorded_and_alerted_once(spark, medium_dir, scratch_dir):
    device_tags.run_device_tags(spark, medium_dir, scratch_dir, "unicom", "20240318", force=True)
    ledger = read_latest(spark, f"{scratch_dir}/run_ledger")
    rows = ledger.where("load_day = '20240318' AND source = 'unicom' AND feedback_type = 'tag_result' AND row_type = 1")
    assert rows.where("model_type IS NULL").count() > 0
    assert rows.where("calculated = 0 OR succeeded = 0").count() == 0
    late = datetime(2024, 3, 19, 12, tzinfo=timezone.utc)
    overdue = ledger.withColumn("succeeded", F.when(F.col("model_type").isNotNull(), F.col("succeeded")).otherwise(0))
    first, _ = ledger_jobs.run_freshness_report(spark, overdue, f"{scratch_dir}/run_ledger", "20240318", late)
    assert first.where("model_type IS NULL").count() > 0
    again, _ = ledger_jobs.run_freshness_report(
        spark, read_latest(spark, f"{scratch_dir}/run_ledger"), f"{scratch_dir}/run_ledger", "20240318", late)
    assert again.count() == 0


def test_landed_files_reach_the_tag_job(spark, small_dir, scratch_dir, tmp_path):
    """Made-up deliveries for device ids of the mapping table."""
    snapshot = spark.read.parquet(f"{small_dir}/id_mapping.parquet").where("id_type = 'imei' AND version = '20240301'")
    ids = {s: snapshot.where(F.col("source") == s).groupBy("id").count().where("count = 1").orderBy("id").first()[0]
           for s in ("unicom", "telecom", "hebei_mobile")}
    delivered = {
        "unicom/20240315/b00/feed_tag_mkt_common_cn_x_20240314_1.txt": f"{ids['unicom'].upper()}|A1:3,B2#0$|v1\nunknown|C3:1|v1",
        "telecom/20240315010203/b00/txt.20240315010203_1.txt": f"{ids['telecom']},D4,9",
        "hebei_mobile/20240315/b00/day=20240313/part_1.json": '{"data":"%s|E5:2#0$x"}' % ids["hebei_mobile"],
        "unicom_stat/20240315-010203/b00/timewindow_20240314_s_20240312.txt": f"header\n{ids['unicom']}|F6:1",
        "shandong_mobile/20240315/b00/shandong_tag_1_20240315.txt": "x|10001|2",
        "shandong_mobile/20240315/b01/20240315_TAG_MAP.txt": "10001|G7\n10002",
    }
    for name, text in delivered.items():
        file = tmp_path / "landing" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(text)
    on_day = F.lit("2024-03-15 10:00:00").cast("timestamp")
    lines = landing.landing.read_lines(spark, [str(tmp_path / "landing" / n) for n in delivered]).withColumn(
        "path", F.regexp_replace(F.regexp_extract("path", "(/landing/.*)$", 1), "%3D", "=")).withColumn("modified", on_day)
    landed = f"{scratch_dir}/raw"
    for _ in range(2):
        landing.run_raw_feeds(spark, small_dir, landed, lines=lines)
    tables = Tables(spark, small_dir, landed)
    assert rows_of(tables("stat_feed").select("tag", "day")) == [("F6:1", "20240312")]
    assert rows_of(tables("tag_dictionary").select("tag_new", "tag", *P.K)) == [
        ("10001", "G7", "20240315", "shandong_mobile", "common", "20240315")]

    device_tags.run_device_tags(spark, small_dir, f"{scratch_dir}/marts", None, "20240315", force=True, landed=landed)
    hits = read_partitioned(spark, f"{scratch_dir}/marts/tag_result").select("id", "tag", "times", "source", "day")
    assert rows_of(hits) == sorted([
        (ids["unicom"], "A1", 3, "unicom", "20240314"), (ids["unicom"], "B2", 1, "unicom", "20240314"),
        (ids["telecom"], "D4", 1, "telecom", "20240314"), (ids["hebei_mobile"], "E5", 2, "hebei_mobile", "20240313")], key=str)


def test_tag_job_joins_the_bucketed_mapping(spark, small_dir, scratch_dir):
    device_tags.run_mapping_buckets(spark, small_dir, scratch_dir, buckets=3)
    device_tags.run_device_tags(spark, small_dir, f"{scratch_dir}/a", "anhui_mobile", "20240315", force=True, mapping=(scratch_dir, 3))
    found = read_partitioned(spark, f"{scratch_dir}/a/tag_result")
    query = device_tags.device_tags_plain(spark, small_dir, source="anhui_mobile")
    assert rows_of(found.select(query.columns)) == rows_of(query)


def test_upsert_rewrites_only_its_partitions(spark, scratch_dir):
    path, files = f"{scratch_dir}/t", lambda: {str(f): f.stat().st_mtime_ns for f in Path(path).glob("*/part-*")}
    schema = "tag string, n int, m int, load_day string"
    stored = spark.createDataFrame([("a", 1, 1, "20240101"), ("b", 2, 2, "20240101"), ("a", 3, 3, "20240102"), ("c", 4, 4, None)], schema)
    upsert_partitions(spark, stored, path, ["load_day", "tag"], "load_day")
    before = files()
    news = spark.createDataFrame([("b", 20, 0, "20240101"), ("c", 30, 0, "20240101")], schema)
    upsert_partitions(spark, news, path, ["load_day", "tag"], "load_day", ["n"])
    after = files()
    assert {f for f in before if f in after} == {f for f in before if "=20240101" not in f}
    assert all(after[f] == before[f] for f in before if f in after)
    assert rows_of(read_partitioned(spark, path)) == sorted(
        [("a", 1, 1, "20240101"), ("b", 20, 2, "20240101"), ("c", 30, None, "20240101"), ("a", 3, 3, "20240102"), ("c", 4, 4, None)], key=str)
    upsert_partitions(spark, stored.where("load_day IS NULL"), path, ["load_day", "tag"], "load_day")
    assert read_partitioned(spark, path).count() == 5


def test_registered_arrivals_column_by_column(spark):
    """One source had been missing, one partition is known, one is new; the ledger rows are made up."""
    then, now = datetime(2024, 3, 1), datetime(2024, 3, 2)
    columns = ["load_day", "source", "model_type", "day", "src_db", "src_table", "dst_db", "dst_table", "feedback_type", "row_type",
               "calculated", "succeeded", "cal_count", "reentry", "src_discover_time", "stat_version", "create_time", "update_time"]
    schema = ("load_day string, source string, model_type string, day string, src_db string, src_table string, dst_db string, "
              "dst_table string, feedback_type string, row_type int, calculated int, succeeded int, cal_count bigint, reentry bigint, "
              "src_discover_time timestamp, stat_version timestamp, create_time timestamp, update_time timestamp")
    target = lambda source: ("raw_db", f"raw_{source}", "mart_db", "device_tag_result", "tag_result")
    known = [("L", "a", "", "", *target("a"), 0, 0, 0, 0, 0, None, then, then, then),
             ("L", "a", "common", "D1", *target("a"), 1, 1, 1, 2, 3, then, then, then, then)]
    raw = spark.createDataFrame([("L", "a", "common", "D1"), ("L", "a", None, "D2"), ("L", "a", None, "D2"), ("M", "a", "common", "D3")],
                                "load_day string, source string, model_type string, day string")
    found = register_arrivals(spark.createDataFrame(known, schema), raw, ["a", "b"], "L", now).select(columns)
    expected = spark.createDataFrame([
        ("L", "a", "", "", *target("a"), 0, 0, 0, 0, 0, now, then, then, now),
        ("L", "a", "common", "D1", *target("a"), 1, 1, 1, 2, 3, then, now, then, then),
        ("L", "b", "", "", *target("b"), 0, 0, 0, 0, 0, None, now, now, now),
        ("L", "a", None, "D2", *target("a"), 1, 0, 0, 0, 0, now, now, now, now)], schema)
    assert rows_of(found) == rows_of(expected)
