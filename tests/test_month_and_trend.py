"""Backfill, monthly allocation and volume changes: against the daily jobs and the cost tables they build on."""

from __future__ import annotations

from collections import defaultdict

import pytest

from feedmart import profiles as P
from feedmart.plans import device_tags, feeds


@pytest.fixture(scope="module")
def untranslated(spark, small_dir):
    return {tuple(r) for r in feeds.missing_dictionaries(spark, small_dir).select(*P.K).collect()}


def test_backfill_counts_both_versions(spark, small_dir, untranslated):
    want = defaultdict(lambda: [0, 0, 0, 0])
    for side, version in enumerate(("20240201", "20240301")):
        for day in ("20240314", "20240315"):
            ids = defaultdict(set)
            for r in device_tags.daily_tag_results(spark, small_dir, day, version).select(*P.K, "id").collect():
                if r[:4] not in untranslated:
                    want[r[:4]][side] += 1
                    ids[r[:4]].add(r.id)
            for k, found in ids.items():
                want[k][2 + side] = len(found)
    got = device_tags.backfill_tag_results(spark, small_dir, "20240314", "20240315").collect()
    assert {tuple(r[:4]): list(r[4:]) for r in got} == want
    assert len(got) == len(want) > 0


def test_backfill_writes_the_new_results_or_nothing(spark, small_dir, scratch_dir):
    with pytest.raises(RuntimeError):
        device_tags.run_backfill(spark, small_dir, scratch_dir, "20240315", "20240315", "20990101")
    done, = device_tags.run_backfill(spark, small_dir, scratch_dir, "20240315", "20240315", "20240201")
    keys = "load_day string, source string, model_type string, day string"
    want = device_tags.daily_tag_results(spark, small_dir, "20240315", "20240201")
    want = want.join(spark.createDataFrame(done["blocked"], keys), P.K, "left_anti").select(want.columns)
    written = spark.read.schema(want.schema).parquet(f"{scratch_dir}/tag_result")
    assert written.exceptAll(want).isEmpty() and want.exceptAll(written).isEmpty() and not want.isEmpty()
