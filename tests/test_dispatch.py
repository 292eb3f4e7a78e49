"""Files are handed over once, whatever the order and number of their listings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from feedmart.sources import landing as L
from feedmart.streaming.dispatch import dispatch_files, dispatch_files_job, handed_over

DAY, NOW = "/landing/shandong/20240315", datetime(2024, 3, 15, 12)
RULES = [
    (1, "anhui_mobile", "common", "norm", r"/landing/anhui/{load_day}/a_{data_day}\.txt", 0, 0, "keep", "id|tag", None, None),
    (2, "shandong_mobile", "common", "norm", r"/landing/shandong/{load_day}/s_{data_day}\.txt", 0, 0, "keep", "id|tag", None, "{data_day}_tag_map.txt"),
]


def test_each_file_is_handed_over_once(spark, scratch_dir):
    """Paths are made up for the test."""
    rules = spark.createDataFrame(RULES, "rule_id long, source string, model_type string, scan_mode string, path_pattern string, "
                                         "day_shift int, skip_lines int, line_rule string, fields string, version_token int, dictionary_name string")
    manifest, out = f"{scratch_dir}/manifest", f"{scratch_dir}/out"

    def run(listed, delivered):
        rows = [(p, s, NOW, NOW) for p, s in listed]
        if rows:
            spark.createDataFrame(rows, "path string, size long, modified timestamp, listed_at timestamp").write.mode("append").parquet(manifest)
        texts = spark.createDataFrame([(p,) for p in delivered], "path string")
        found = dispatch_files(spark, manifest, rules, texts, out, files_per_trigger=1)
        return sorted((r.path, r.rule_id, r.dictionary) for r in found.collect())

    anhui, late = "/landing/anhui/20240315/a_20240314.txt", "/landing/anhui/20240101/a_20240101.txt"
    waiting, dictionary = f"{DAY}/s_20240314.txt", f"{DAY}/20240314_TAG_MAP.txt"
    assert run([(anhui, 5), (anhui, 9), (waiting, 5), ("/landing/other.txt", 5), (late, 0)], [anhui, waiting]) == [(anhui, 1, None)]
    # Listed again, also as empty; a file that was empty has content now.
    assert run([(anhui, 0), (anhui, 9), (late, 3)], [anhui, waiting]) == [(late, 1, None)]
    # The dictionary comes without a new listing of its file.
    assert run([], [anhui, waiting, dictionary]) == [(waiting, 2, dictionary)]
    assert run([(waiting, 5)], [anhui, waiting, dictionary]) == []
    assert handed_over(spark, f"{out}/handed_over").count() == 3


def test_all_listed_files_match_the_rules(spark, small_dir):
    manifest = spark.read.parquet(f"{small_dir}/file_manifest.parquet").where("size > 0")
    rules = spark.read.parquet(f"{small_dir}/landing_rules.parquet")
    claimed = L.claimed_files(manifest, rules).where("dictionary IS NULL").select("path", "rule_id", "load_day").distinct()
    found = dispatch_files_job(spark, small_dir)
    assert found.count() == found.select("path", "rule_id").distinct().count()
    alone = found.where(F.col("dictionary").isNull()).select("path", "rule_id", "load_day")
    assert alone.exceptAll(claimed).count() == claimed.exceptAll(alone).count() == 0 < claimed.count()
    assert found.where("dictionary IS NOT NULL").count() > 0
