"""Audience operators, identity groups and reopened partitions against brute force on small made-up rows."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime
from itertools import combinations

import pytest
from pyspark.ml import PipelineModel

from feedmart.operators import audience, ledger
from feedmart.operators.identity_groups import identity_groups
from feedmart.plans import audience as jobs

HITS = "ieid string, ifid string, tag string, times int, load_day string, source string, model_type string, day string"


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(3).choice
    return [(pick(["a", "b", "c", "", None]), pick(["a", "x", None]), pick(["T1", "t1", "T2", "", None]), pick([None, 0, 1, 5]),
             pick(["20240229", "20240301", "20240302"]), pick(["s1", "s2", "s3"]), pick(["common", "idfa", None]),
             pick(["20240228", "20240229"])) for _ in range(400)]


def with_devices(rows):
    for ieid, ifid, tag, times, load_day, source, model, day in rows:
        device = ifid if model == "idfa" else ieid
        if device and tag:
            yield device, tag, times or 0, load_day, source, model, day


def test_tag_profiles(spark, rows):
    most = defaultdict(int)
    for device, tag, times, _, source, model, day in with_devices(rows):
        key = device, tag, day, source, model
        most[key] = max(most[key], times)
    expected = defaultdict(lambda: [set(), 0])
    for (device, tag, day, *_), times in most.items():
        expected[device, tag][0].add(day)
        expected[device, tag][1] += times
    expected = {(*k, len(days), n, min(days), max(days)) for k, (days, n) in expected.items()}
    # Every row is delivered twice, which changes nothing.
    found = audience.tag_profiles(spark.createDataFrame(rows + rows, HITS)).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_source_overlap(spark, rows):
    rows = rows[:40]
    devices = defaultdict(set)
    for device, _, _, load_day, source, _, _ in with_devices(rows):
        devices[load_day[:6], source].add(device)
    expected = {(m, a, b, len(devices[m, a]), len(devices[m, b]), len(devices[m, a] & devices[m, b]))
                for m in ("202402", "202403") for a, b in combinations(["s1", "s2", "s3"], 2) if devices[m, a] & devices[m, b]}
    found = audience.source_overlap(spark.createDataFrame(rows, HITS)).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_identity_groups(spark):
    pick = random.Random(5)
    rows = [(f"id{pick.randrange(60):02}", *[pick.choice([None, "", f"v{pick.randrange(90)}"]) for _ in range(3)]) for _ in range(80)]
    # A long chain, whose ends only meet through all others, and an id without identifiers.
    rows += [(f"chain{i:02}", f"c{i // 2}", f"c{(i + 1) // 2}", None) for i in range(40)] + [("lone", None, "", None), ("", "v1", "v2", "v3")]
    group = {r[0]: r[0] for r in rows if r[0]}
    while True:
        before = dict(group)
        for column in (1, 2, 3):
            for value in {r[column] for r in rows if r[column]}:
                members = [r[0] for r in rows if r[column] == value and r[0]]
                low = min((group[m] for m in members), default=None)
                group |= dict.fromkeys(members, low)
        if group == before:
            break
    sizes = defaultdict(int)
    for g in group.values():
        sizes[g] += 1
    mapping = spark.createDataFrame(rows, "id string, value_md5_14 string, value_md5_15 string, pid string")
    found = identity_groups(mapping.unionByName(mapping)).collect()
    assert sorted(map(tuple, found)) == sorted((i, g, sizes[g]) for i, g in group.items())
    assert identity_groups(mapping.limit(0)).count() == 0


def test_lost_partitions_are_reopened(spark):
    keys = ["20240301", "s", None, "20240229", "raw", "r", "mart"]
    books = spark.createDataFrame(
        [(*keys, "lost", 1, 1, 1), (*keys, "there", 1, 1, 1), (*keys, "unseen", 1, 1, 0), (*keys, "waiting", 1, 0, 0)],
        ", ".join(f"{k} string" for k in ledger.LEDGER_KEY[:-1]) + ", row_type int, calculated int, succeeded int")
    at = datetime(2024, 3, 1)
    log = spark.createDataFrame(
        [(1, *keys, "lost", at, 1), (2, *keys, "lost", at, 0), (3, *keys, "there", at, 0), (4, *keys, "there", at, 1), (5, *keys, "waiting", at, 0)],
        "log_id long, " + ", ".join(f"{k} string" for k in ledger.LEDGER_KEY[:-1]) + ", run_at timestamp, output_exists int")
    lost = ledger.lost_partitions(books, log)
    assert [(r.dst_table, r.succeeded) for r in lost.collect()] == [("lost", 1)]
    after = {r.dst_table: (r.calculated, r.succeeded) for r in ledger.reopen(books, lost).collect()}
    assert after == {"lost": (0, 0), "there": (1, 1), "unseen": (1, 0), "waiting": (0, 0)}


def test_propensity_beats_the_base_rate_and_ignores_later_hits(spark, medium_dir, scratch_dir):
    scored = jobs.category_propensity(spark, medium_dir, model_path=f"{scratch_dir}/model").toPandas()
    share = scored.label.mean()
    assert len(scored) > 1000 and scored.device.is_unique and 0 < share < 1
    assert ((scored.score - scored.label) ** 2).mean() < share * (1 - share)
    ranks, positive = scored.score.rank(), scored.label == 1
    n = positive.sum()
    assert (ranks[positive].sum() - n * (n + 1) / 2) / (n * (len(scored) - n)) > 0.6

    model = PipelineModel.load(f"{scratch_dir}/model")
    past = [("d", "20240330", "20240329", 3, 1), ("e", "20240320", "20240320", 1, 0)]
    later = [("d", "20240401", "20240331", 9, 9), ("e", "20240405", "20240402", 9, 9), ("new", "20240402", "20240401", 1, 1)]
    scores = []
    for rows in (past, past + later):
        activity = spark.createDataFrame(rows, "device string, load_day string, day string, hits long, category_hits long")
        found = audience.propensity_scores(audience.propensity_rows(activity, "20240401"), model).orderBy("device").collect()
        scores.append([(r.device, r.score) for r in found])
    assert scores[0] == scores[1] and [r.label for r in found] == [0, 1]
