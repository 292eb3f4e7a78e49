"""Writing jobs keep what they should: NULL keys, other ledger columns, committed versions, earlier weeks."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from feedmart.operators import ledger as L
from feedmart.plans import device_map, device_tags
from feedmart.sinks import read_latest, rewrite_table, upsert_table
from feedmart.streaming.feedback import stored_pins

NOW = datetime(2024, 3, 18, 12)


def test_job_equals_query_with_null_models(spark, medium_dir, scratch_dir):
    done = device_tags.run_device_tags(spark, medium_dir, scratch_dir, "unicom", "20240318", force=True)
    assert done["partitions"] > 0
    written = spark.read.parquet(f"{scratch_dir}/tag_result")
    query = device_tags.device_tags_plain(spark, medium_dir, load_day="20240318", source="unicom")
    assert written.count() == query.count()
    # Only partitions without a model type are calculated again.
    again = device_tags.run_device_tags(spark, medium_dir, scratch_dir, "unicom", "20240318")
    raw = spark.read.parquet(f"{medium_dir}/tag_feed.parquet").where("source = 'unicom' AND load_day = '20240318'")
    assert again["partitions"] == raw.where("model_type IS NULL").select("day").distinct().count()
    assert spark.read.parquet(f"{scratch_dir}/tag_result").count() == query.count()


def test_job_fails_without_the_pinned_mapping_version(spark, small_dir, scratch_dir):
    with pytest.raises(RuntimeError, match="no id-mapping snapshot"):
        device_tags.run_device_tags(spark, small_dir, scratch_dir, "anhui_mobile", "20240315", force=True,
                                    version="20990101")
    assert not os.path.exists(f"{scratch_dir}/tag_result")


def test_registering_arrivals_keeps_other_ledger_columns(spark, medium_dir):
    ledger = spark.read.parquet(f"{medium_dir}/run_ledger.parquet")
    day = ledger.where("cal_last_time IS NOT NULL").agg(F.max("load_day")).first()[0]
    scope = ledger.where((F.col("load_day") == day) & (F.col("feedback_type") == "tag_result"))
    feed = spark.read.parquet(f"{medium_dir}/tag_feed.parquet")
    after = L.register_arrivals(ledger, feed, ["unicom"], day, NOW)
    for column in ("cal_first_time", "cal_last_time", "warn_mail_last_time"):
        assert after.agg(F.count(column)).first() == scope.agg(F.count(column)).first()


def test_upsert_matches_null_keys(spark, scratch_dir):
    rows = spark.createDataFrame([(None, "a", 1), ("x", "b", 2)], "model string, tag string, n int")
    for _ in range(3):
        upsert_table(spark, rows, f"{scratch_dir}/t", ["model", "tag"])
    assert read_latest(spark, f"{scratch_dir}/t").count() == 2


def test_unfinished_version_is_not_read(spark, scratch_dir):
    root = f"{scratch_dir}/versions"
    setting = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    rewrite_table(spark.range(3), root)
    later = rewrite_table(spark.range(5), root)
    os.remove(f"{later}/_SUCCESS")
    assert read_latest(spark, root).count() == 3
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == setting


def test_job_of_all_sources_equals_the_query(spark, medium_dir, scratch_dir):
    done = device_tags.run_device_tags(spark, medium_dir, scratch_dir, None, "20240318", force=True)
    blocked = {tuple(p) for p in done["blocked"]}
    schema = device_tags.daily_tag_results(spark, medium_dir, "20240318").schema
    written = spark.read.schema(schema).parquet(f"{scratch_dir}/tag_result")
    query = device_tags.daily_tag_results(spark, medium_dir, "20240318")
    for load_day, source, model, day in blocked:
        query = query.where(~((F.col("source") == source) & F.col("model_type").eqNullSafe(F.lit(model)) & (F.col("day") == day)))
    assert written.count() == query.count() > 0
    assert written.drop("model_type").exceptAll(query.drop("model_type")).count() == 0
    ledger = read_latest(spark, f"{scratch_dir}/run_ledger").where(
        "load_day = '20240318' AND feedback_type = 'tag_result' AND row_type = 1 AND cal_last_time = timestamp'2024-03-16 02:00:00'")
    assert ledger.where("succeeded = 1").count() > 0


def test_device_map_job_equals_the_query(spark, medium_dir, scratch_dir):
    done = device_map.run_device_map(spark, medium_dir, scratch_dir, "unicom", "20240318")
    query = device_map.device_map(spark, medium_dir, "20240318", "unicom")
    written = spark.read.parquet(f"{scratch_dir}/device_map")
    assert done["partitions"] > 0 and written.count() == query.count() > 0
    again = device_map.run_device_map(spark, medium_dir, scratch_dir, "unicom", "20240318")
    assert again["partitions"] < done["partitions"]


def test_stream_keeps_its_mapping_versions(spark, scratch_dir):
    old = spark.createDataFrame([("imei", "unicom", "1")], "id_type string, source string, version string")
    new = old.unionByName(old.withColumn("version", F.lit("2")))
    assert stored_pins(spark, old, f"{scratch_dir}/pins") == [("imei", "unicom", "1")]
    assert stored_pins(spark, new, f"{scratch_dir}/pins") == [("imei", "unicom", "1")]
