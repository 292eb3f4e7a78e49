"""Jobs without a SQL statement of their own: checked against brute force,
exact counts, round trips and properties (restart, idempotence)."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import duckdb
import pytest
from pyspark.sql import functions as F

from feedmart import profiles as P
from feedmart import sinks
from feedmart.operators import ledger as L
from feedmart.plans import device_tags, feeds, ledger
from feedmart.plans.tag_hits_sql import HITS_SELECT, SNAPSHOT_CTE
from feedmart.sources.tables import Tables
from feedmart.streaming import feedback

from oracle import assert_same_rows, duck_rows


def _nkey(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


def _frame_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_nkey)


def test_scored_hits_match_sql_over_rekeyed_ids(spark, medium_dir):
    """The scored job equals SQL over the same translated rows, with ids re-keyed by Spark."""
    rekeyed = feeds.rekey_ids(spark, medium_dir).toPandas()
    con = duckdb.connect()
    for name in ("scored_feed", "tag_dictionary", "id_mapping"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{medium_dir}/{name}.parquet')")
    con.register("rekeyed", rekeyed)
    sql = "WITH " + SNAPSHOT_CTE + """,
    d AS (SELECT load_day, source, model_type, trim(day) AS day, tag_new, max(tag) AS tag FROM tag_dictionary GROUP BY ALL),
    t AS (SELECT f.*, coalesce(d.tag, '') AS name FROM scored_feed f LEFT JOIN d
          ON d.load_day = f.load_day AND d.source = f.source AND d.model_type = f.model_type
         AND d.day = f.day AND d.tag_new = f.tag WHERE f.load_day = '20240315'),
    items AS (SELECT lower(r.new_id) AS key, 'shandong_mobile' AS map_source, '' AS tag_limit_version,
                     t.load_day, t.source, t.model_type, t.day, trim(t.name) AS tag,
                     TRY_CAST(round(TRY_CAST(t.score AS DOUBLE)) AS INTEGER) AS times, 1 AS merge_times
              FROM t JOIN rekeyed r ON r.id IS NOT DISTINCT FROM t.id WHERE t.score IS NOT NULL)
    """ + HITS_SELECT.format(items="items")
    rel = con.sql(sql)
    expected = sorted((tuple(r) for r in rel.fetchall()), key=_nkey)
    got = _frame_rows(device_tags.device_tags_scored(spark, medium_dir))
    assert got == expected and len(got) > 0


def test_scored_job_stops_without_dictionary(spark, small_dir):
    missing = feeds.missing_dictionaries(spark, small_dir).where(F.col("load_day") == "20240315").count()
    if missing == 0:
        pytest.skip("every scored partition of the day has a dictionary")
    with pytest.raises(RuntimeError):
        device_tags.device_tags_scored(spark, small_dir)


def test_daily_results_are_the_union_of_source_jobs(spark, medium_dir):
    t = Tables(spark, medium_dir)
    day = "20240315"
    combined = device_tags.daily_tag_results(spark, medium_dir, day)
    parts = None
    for source in sorted({r.source for r in t("tag_feed").where(F.col("load_day") == day).select("source").distinct().collect()}):
        df = device_tags.device_tags_plain(spark, medium_dir, day, source)
        parts = df if parts is None else parts.unionByName(df)
    parts = parts.unionByName(device_tags.device_tags_scored(spark, medium_dir, day, check_dictionaries=False))
    for s in P.UNSCORED_SOURCES:
        parts = parts.unionByName(device_tags.device_tags_unscored(spark, medium_dir, day, s))
    for s in P.PACKED_SOURCES:
        parts = parts.unionByName(device_tags.device_tags_packed(spark, medium_dir, day, s))
    assert combined.exceptAll(parts).count() == 0 and parts.exceptAll(combined).count() == 0


def test_stream_counts_survive_restart(spark, medium_dir, tmp_path):
    """Files arrive in two waves with a restart in between; counts equal one batch pass."""
    feed = spark.read.parquet(f"{medium_dir}/tag_feed.parquet")
    landing = str(tmp_path / "landing")
    state = str(tmp_path / "state")
    parts = feed.randomSplit([0.5, 0.5], seed=3)
    parts[0].write.parquet(f"{landing}/wave=1")
    feedback.stream_partition_counts(spark, landing, state, files_per_trigger=2)
    parts[1].write.parquet(f"{landing}/wave=2")
    got = feedback.stream_partition_counts(spark, landing, state, files_per_trigger=2)
    want = feed.groupBy(*P.K).agg(F.count(F.lit(1)).alias("rows"),
                                  F.count_distinct(F.lower(F.trim("id"))).alias("ids"))
    assert _frame_rows(got) == _frame_rows(want)


def test_stream_feedback_equals_batch_across_restart(spark, small_dir, tmp_path):
    feed = spark.read.parquet(f"{small_dir}/tag_feed.parquet")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    a, b = feed.randomSplit([0.5, 0.5], seed=5)
    a.write.parquet(f"{landing}/wave=1")
    mapping = f"{small_dir}/id_mapping.parquet"
    feedback.stream_feedback(spark, landing, mapping, out)
    b.write.parquet(f"{landing}/wave=2")
    got = feedback.stream_feedback(spark, landing, mapping, out)
    from feedmart.operators import tags as T
    want = T.resolve_tag_hits(T.prepare_plain(feed), spark.read.parquet(mapping), device_tags.DEFAULT_RUN_TIME)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_streamed_hits_take_one_file_in_a_partition(spark, small_dir, tmp_path):
    out = str(tmp_path / "hits")
    got = feedback.stream_feedback(spark, f"{small_dir}/tag_feed.parquet", f"{small_dir}/id_mapping.parquet", out)
    written = list((tmp_path / "hits" / "tag_result").rglob("*.parquet"))
    assert len(written) == got.select("load_day", "source", "model_type", "day").distinct().count() > 0


def test_partition_overwrite_keeps_other_partitions(spark, tmp_path):
    path = str(tmp_path / "t")
    df1 = spark.createDataFrame([("a", "d1"), ("b", "d2")], "v string, day string")
    sinks.overwrite_partitions(df1, path, ["day"], [{"day": "d1"}, {"day": "d2"}])
    df2 = spark.createDataFrame([("c", "d1")], "v string, day string")
    sinks.overwrite_partitions(df2, path, ["day"], [{"day": "d1"}, {"day": "d3"}])
    rows = sorted(tuple(r) for r in spark.read.schema("v string, day string").parquet(path).collect())
    assert rows == [("b", "d2"), ("c", "d1")]
    sinks.overwrite_partitions(df2.limit(0), path, ["day"], [{"day": "d1"}])
    rows = sorted(tuple(r) for r in spark.read.schema("v string, day string").parquet(path).collect())
    assert rows == [("b", "d2")]


def test_upsert_is_idempotent_and_keyed(spark, tmp_path):
    root = str(tmp_path / "u")
    base = spark.createDataFrame([("k1", 1), ("k2", 2)], "k string, v int")
    sinks.upsert_table(spark, base, root, ["k"])
    upd = spark.createDataFrame([("k2", 20), ("k3", 3)], "k string, v int")
    sinks.upsert_table(spark, upd, root, ["k"])
    first = _frame_rows(sinks.read_latest(spark, root))
    sinks.upsert_table(spark, upd, root, ["k"])
    assert _frame_rows(sinks.read_latest(spark, root)) == first == [("k1", 1), ("k2", 20), ("k3", 3)]
    assert len(sinks.versions(spark, root)) == 3


def test_append_day_refuses_empty_input(spark, tmp_path):
    with pytest.raises(ValueError):
        sinks.append_day(spark.createDataFrame([], "v string, day string"), str(tmp_path / "a"), "20240301")


def test_register_arrivals_is_idempotent(spark, medium_dir):
    now = datetime(2024, 3, 15, 12, 0, tzinfo=timezone.utc)
    t = Tables(spark, medium_dir)
    once = ledger.register_arrivals(spark, medium_dir, now=now)
    ledger_cols = once.columns
    merged = once.unionByName(
        t("run_ledger").where((F.col("load_day") != "20240315") | (F.col("feedback_type") != "tag_result"))
        .select(*ledger_cols))
    twice = L.register_arrivals(merged, t("tag_feed"), P.sources_of(P.PLAIN), "20240315", now)
    assert _frame_rows(twice) == _frame_rows(once)
    assert once.where(F.col("row_type") == 0).select("source").distinct().count() >= len(P.sources_of(P.PLAIN))


def test_freshness_marks_rows_once(spark, medium_dir):
    now = datetime(2024, 3, 15, 12, 0, tzinfo=timezone.utc)
    led = Tables(spark, medium_dir)("run_ledger")
    alerts = L.freshness_alerts(led, "20240315", now)
    marked = L.mark_alerted(led, alerts, now)
    assert alerts.count() > 0
    assert L.freshness_alerts(marked, "20240315", now).count() == 0


def test_record_outcomes_marks_calculated(spark, medium_dir):
    now = datetime(2024, 3, 15, 12, 0, tzinfo=timezone.utc)
    pend = ledger.pending_partitions(spark, medium_dir)
    after = ledger.record_outcomes(spark, medium_dir, now=now)
    rerun = L.pending_partitions(Tables(spark, medium_dir)("tag_feed").where(F.col("load_day") == "20240315"),
                                 after, "tag_result")
    tagged = after.where((F.col("row_type") == 1) & (F.col("feedback_type") == "tag_result"))
    in_ledger = pend.join(tagged.select(*P.K), P.K, "left_semi")
    assert rerun.join(in_ledger, P.K, "left_semi").count() == 0


def test_daily_job_writes_partitions_and_skips_done_work(spark, medium_dir, tmp_path):
    out = str(tmp_path / "mart")
    first = device_tags.run_device_tags(spark, medium_dir, out, "unicom", "20240315", force=True)
    assert first["partitions"] > 0
    schema = "id string, tag string, times int, merge_times int, ieid string, ifid string, pid string, " \
             "tag_limit_version string, ieid15 string, plat string, pid_ltm string, province_cn string, " \
             "carrier string, incr_time string, load_day string, source string, model_type string, day string"
    written = spark.read.schema(schema).parquet(f"{out}/tag_result")
    want = device_tags.device_tags_plain(spark, medium_dir, "20240315", "unicom")
    assert written.exceptAll(want).count() == 0 and want.exceptAll(written).count() == 0
    again = device_tags.run_device_tags(spark, medium_dir, out, "unicom", "20240315")
    assert again["partitions"] == 0
    forced = device_tags.run_device_tags(spark, medium_dir, out, "unicom", "20240315", force=True)
    assert forced["partitions"] == first["partitions"]
    rewritten = spark.read.schema(schema).parquet(f"{out}/tag_result")
    assert rewritten.exceptAll(want).count() == 0 and want.exceptAll(rewritten).count() == 0


def test_taxonomy_refresh_versions_and_rerun(spark, medium_dir, tmp_path):
    from feedmart.plans import taxonomy
    root = str(tmp_path / "taxonomy")
    taxonomy.run_refresh_taxonomy(spark, medium_dir, root, "20240301")
    first = _frame_rows(sinks.read_latest(spark, root))
    assert first == _frame_rows(taxonomy.refresh_taxonomy(spark, medium_dir, "20240301"))
    taxonomy.run_refresh_taxonomy(spark, medium_dir, root, "20240301")
    assert _frame_rows(sinks.read_latest(spark, root)) == first
    assert len(sinks.versions(spark, root)) == 2


def test_gateway_visits_append_again_on_rerun(spark, medium_dir, tmp_path):
    from feedmart.plans import gateway
    from feedmart.sources.gateway import day_of, kind_of
    responses = spark.read.parquet(f"{medium_dir}/gateway_responses.parquet")
    day = (responses.where(kind_of(F.col("key_prefix")) == "summary")
           .select(day_of(F.col("key_prefix")).alias("d")).orderBy("d").first().d)
    root = str(tmp_path / "visits")
    n = gateway.load_gateway_visits(spark, medium_dir, day).count()
    gateway.run_load_gateway_visits(spark, medium_dir, root, day)
    gateway.run_load_gateway_visits(spark, medium_dir, root, day)
    assert spark.read.parquet(root).where(F.col("day") == day).count() == 2 * n > 0
    with pytest.raises(ValueError):
        gateway.run_load_gateway_visits(spark, medium_dir, root, "19990101")


def test_tag_statistics_replace_only_present_partitions(spark, medium_dir, tmp_path):
    from feedmart.plans import statistics
    root = str(tmp_path / "stats")
    statistics.run_tag_statistics(spark, medium_dir, root, "20240314")
    statistics.run_tag_statistics(spark, medium_dir, root, "20240315")
    statistics.run_tag_statistics(spark, medium_dir, root, "20240315")
    schema = "id string, tag string, cnt string, load_day string, source string, model_type string, day string"
    stored = spark.read.schema(schema).parquet(root)
    both = statistics.tag_statistics(spark, medium_dir, "20240314").unionByName(
        statistics.tag_statistics(spark, medium_dir, "20240315"))
    assert stored.exceptAll(both).count() == 0 and both.exceptAll(stored).count() == 0


def test_audit_run_writes_counts_status_and_digest(spark, medium_dir, tmp_path):
    from feedmart.plans import audit
    out = str(tmp_path / "audit")
    paths = audit.run_retired_tag_audit(spark, medium_dir, out)
    violations = audit.retired_tag_audit(spark, medium_dir)
    status = sinks.read_latest(spark, f"{out}/tag_status")
    bumped = status.join(violations.select("id").distinct(), "id", "left_semi")
    before = spark.read.parquet(f"{medium_dir}/tag_status.parquet").join(violations.select("id").distinct(), "id",
                                                                         "left_semi")
    assert sum(r.check_times for r in bumped.collect()) == sum(r.check_times + 1 for r in before.collect())
    assert sinks.read_latest(spark, f"{out}/owner_digest").count() == violations.select("owner").distinct().count()
    assert set(paths) == {"tag_counts", "tag_status", "digest"}


def test_freshness_run_stamps_and_expires(spark, medium_dir, tmp_path):
    now = datetime(2024, 3, 15, 12, 0, tzinfo=timezone.utc)
    led = Tables(spark, medium_dir)("run_ledger")
    root = str(tmp_path / "ledger")
    alerts, _ = ledger.run_freshness_report(spark, led, root, "20240315", now)
    assert alerts.count() > 0
    stored = sinks.read_latest(spark, root)
    assert L.freshness_alerts(stored, "20240315", now).count() == 0
    assert stored.count() == L.expire_ledger(led, now).count()
