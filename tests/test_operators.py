"""Hand-worked cases for the operators: parsing, codecs, costs, windows, ties."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from feedmart.functions import crypto
from feedmart.functions.devices import decode_device_id, device_info
from feedmart.functions.imei import complete_imei
from feedmart.functions.items import item_fields, pieces
from feedmart.operators.activity import merge_activity_ranges
from feedmart.operators.identity import (MAPPING_COLUMNS, device_name, frequent_keys, mapping_for_feed, prefilter_mapping,
                                         resolve_keys, resolve_keys_in_buckets)
from feedmart.operators.tags import explode_stat_items
from feedmart.sinks import write_buckets
from feedmart.sources.gateway import decode_records
from feedmart.plans.device_map import device_payloads

K = ["load_day", "source", "model_type", "day"]


def items(spark, kind, text):
    df = spark.createDataFrame([(text,)], "t string")
    fields = item_fields(F.lit(kind), F.col("p"), F.lit(None).cast("int"))
    rows = df.select(F.explode(pieces(F.lit(kind), F.col("t"))).alias("p")).select(*[c.alias(n) for n, c in fields.items()])
    return sorted(tuple(r) for r in rows.collect())


def test_tag_list_items(spark):
    assert items(spark, "list", 'a:2.5:7,"b",c:x') == sorted([("a", 3, 7), ("b", 1, 1), ("c", None, 1)])
    assert items(spark, "list", "a:1,") == sorted([("a", 1, 1), ("", 1, 1)])
    assert items(spark, "list", None) == []


def test_proxy_items(spark):
    assert items(spark, "proxy", "a:4:9#,b#") == sorted([("a", 4, 4), ("b", 1, 1)])
    assert items(spark, "proxy", "a:4.5") == [("a", 4, 4)]


def test_stat_items_remove_redelivered_rows(spark):
    rows = [("i1 ", "a:3,b", "", "20240315", "unicom", "common", "20240314")] * 2
    df = spark.createDataFrame(rows, "id string, tag string, tag_limit_version string, " + ", ".join(f"{k} string" for k in K))
    out = sorted((r.id, r.tag, r.cnt) for r in explode_stat_items(df).collect())
    assert out == [("i1", "a", "3"), ("i1", "b", "")]


def test_aes_law_and_round_trip(spark):
    df = spark.createDataFrame([("device-1",)], "p string")
    enc = df.select(crypto.encrypt_base64(F.col("p"), "a" * 16, "b" * 16).alias("c")).first().c
    assert enc == "+UhiTqgs6YK7Cgluo8AP/Q=="
    back = spark.createDataFrame([(enc,), ("not base64!",), (None,)], "c string").select(
        crypto.decrypt_base64(F.col("c"), "a" * 16, "b" * 16).alias("p")).collect()
    assert [r.p for r in back] == ["device-1", None, None]
    assert crypto.fit_key("short") == b"short00000000000"
    assert crypto.fit_key("x" * 20) == b"x" * 16


def test_rekey_round_trip(spark):
    ids = spark.createDataFrame([("dev-a",), ("",)], "p string").select(
        crypto.encrypt_base64(F.col("p"), "old", "oldiv").alias("c"))
    out = ids.select(crypto.decrypt_base64(crypto.rekey(F.col("c"), "old", "oldiv", "new", "newiv"), "new", "newiv")
                     .alias("p")).collect()
    assert sorted(r.p for r in out) == ["", "dev-a"]


def test_luhn_check_digit(spark):
    df = spark.createDataFrame([("49015420323751",), ("4901542032375",), ("49015420323 751",)], "c string")
    valid, imei15 = complete_imei(F.col("c"))
    out = [(r.v, r.i) for r in df.select(valid.alias("v"), imei15.alias("i")).collect()]
    assert out == [(True, "490154203237518"), (False, None), (True, "490154203237518")]


def test_device_payload_fields(spark):
    rows = [("u1", "t1:1#1$bcAF#b$Acme,n$One,v$9#jaB"), ("u2", "t1:8#0$###"), ("u3", "t1:8"),
            ("u4", "t1:1#1$x#b$Acme,n$One,#")]
    df = spark.createDataFrame([(i, p, "20240315", "unicom", "common", "20240314") for i, p in rows],
                               "raw_id string, payload string, " + ", ".join(f"{k} string" for k in K))
    out = {r.raw_id: r for r in device_payloads(df, "unicom").collect()}
    assert set(out) == {"u1", "u4"}
    u1 = out["u1"]
    assert (u1.plat, u1.duid, u1.brand, u1.market_name, u1.os_type, u1.ifid) == ("1", "12af", "Acme", "One", "9", "90b")
    assert (out["u4"].brand, out["u4"].market_name, out["u4"].os_type) == ("", "", "")
    hebei = spark.createDataFrame([("h1", "t1:1#1$bc#ja", "20240315", "hebei_mobile", "common", "20240313")],
                                  "raw_id string, payload string, " + ", ".join(f"{k} string" for k in K))
    h = device_payloads(hebei, "hebei_mobile").first()
    assert (h.duid, h.ifid, h.brand) == ("bc", "ja", "")


def test_decode_device_id(spark):
    out = spark.createDataFrame([("bcAF",), (None,), ("kz",)], "d string").select(
        decode_device_id(F.col("d")).alias("x")).collect()
    assert [r.x for r in out] == ["12af", "", ":I"]


def test_device_info_needs_three_pieces(spark):
    df = spark.createDataFrame([("b$Acme,n$One,",), ("b$A,n$B,v$C,,",), ("b$A,nB,v$C",)], "s string")
    out = [tuple(r) for r in df.select(device_info(F.col("s")).alias("i")).select("i.*").collect()]
    assert out == [("", "", ""), ("A", "B", "C"), ("A", "", "C")]


def _hits(spark):
    rows = [("d1", "t1"), ("d1", "t1"), ("d1", "t2"), ("d2", "t1"), ("d3", "t9")]
    return spark.createDataFrame([(i, t, "s", "20240315", "20240314", "common") for i, t in rows],
                                 "id string, tag string, source string, load_day string, day string, model_type string")


def _taxonomy(spark):
    return spark.createDataFrame([("c1", "t1", "L"), ("c2", "t2", "L")], "cate_l1 string, tag string, plat string")


def test_activity_ranges(spark):
    pts = [1000, 1100, 2000, 3000]
    df = spark.createDataFrame([("s", t) for t in pts] + [("s", None)], "k string, t bigint")
    r = merge_activity_ranges(df, ["k"], "t").first()
    assert (r.ranges, r.n_ranges) == ("700,1100|1700,2000|2700,3000", 3)
    pts = [10100, 10000, 30000, 31000, 30200, 30300, 30500, 30700, 31500]
    df = spark.createDataFrame([("s", t) for t in pts], "k string, t bigint")
    assert merge_activity_ranges(df, ["k"], "t").first().ranges == "9700,10100|29700,31000|31200,31500"
    only_null = spark.createDataFrame([("n", None)], "k string, t bigint")
    assert merge_activity_ranges(only_null, ["k"], "t").first().ranges == ""


def _ts(text):
    return datetime.strptime(text, "%Y-%m-%d %H:%M").replace(tzinfo=timezone.utc)


def _status(spark, rows):
    ts = _ts
    data = [(i, "1", "zh", "unicom", "0", tag, st, mail, 1, ts(eff), ts(upd)) for i, tag, st, mail, eff, upd in rows]
    return spark.createDataFrame(data, "id bigint, carrier_id string, carrier_zh string, carrier_en string, "
                                       "shard string, tag string, status string, user_email string, "
                                       "check_times int, effective_day timestamp, update_time timestamp")


def test_gateway_int_fields_and_stop(spark):
    body = '{{"result":{{"value":"g|@|c|@|a|@|20240301|@|{h}|@|{pv}|@|d|@|x|@|y|@|z"}}}}'
    rows = [("p_day_20240301_1", 0, body.format(h="12.9", pv="3")),
            ("p_day_20240301_1", 1, body.format(h="x", pv="4.0")),
            ("p_day_20240301_1", 2, '{"result":null}'),
            ("p_day_20240301_1", 3, body.format(h="1", pv="1"))]
    df = spark.createDataFrame(rows, "key_prefix string, seq bigint, body string")
    from feedmart.sources.gateway import DETAIL_FIELDS, DETAIL_INTS
    out = sorted((r.seq, r.hour, r.pv) for r in decode_records(df, DETAIL_FIELDS, DETAIL_INTS).collect())
    assert out == [(0, 12, 3), (1, None, 4)]


def mapping_of(keys, **columns):
    """A made-up snapshot with one row per key."""
    known = {"source": "unicom", "id_type": "imei", **columns}
    return keys.select(*[F.col("key").alias(c) if c == "id" else F.lit(known.get(c, "x")).alias(c) for c in MAPPING_COLUMNS])


def test_prefilter_keeps_every_matching_row(spark):
    keys = spark.range(30_000).select(F.concat(F.lit("k"), "id").alias("key"))
    others = spark.range(30_000).select(F.concat(F.lit("other"), "id").alias("key"))
    feed = keys.unionByName(keys.limit(10)).unionByName(spark.createDataFrame([(None,)], "key string"))
    kept = prefilter_mapping(mapping_of(keys.unionByName(others)), feed)
    assert kept.where("id LIKE 'k%'").count() == 30_000
    assert kept.where("id LIKE 'other%'").count() < 600
    assert mapping_for_feed(mapping_of(keys.unionByName(others)), feed).count() == 30_000
    assert prefilter_mapping(mapping_of(keys), feed.where("false")).count() == 0


def test_bucketed_mapping_is_not_shuffled(spark, scratch_dir):
    feed = spark.range(3_000).select(
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 700)).alias("key"),
        F.lit("unicom").alias("map_source"), F.lit("imei").alias("id_type"))
    keys = feed.select("key").distinct()
    mapping = mapping_of(keys).unionByName(mapping_of(keys.where("key = 'hot'"), pid="2"))
    table = write_buckets(mapping.withColumn("device", device_name("id_type", "source", "id")), f"{scratch_dir}/m", "device", 4)
    assert frequent_keys(feed) == ["hot"]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = resolve_keys_in_buckets(feed, spark.table(table))
        rows = Counter(map(tuple, joined.select("key", "m_pid").collect()))
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert rows == Counter(map(tuple, resolve_keys(feed, spark.table(table)).select("key", "m_pid").collect()))
    assert rows["hot", "2"] == 1_000
    final = plan.split("Initial Plan")[0]
    assert "SortMergeJoin" in final and final.count("Exchange hashpartitioning") == 1


def test_join_splits_a_hot_device_id(spark):
    feed = spark.range(40_000).select(
        F.when(F.col("id") % 3 > 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), "id")).alias("key"),
        F.lit("unicom").alias("map_source"), F.lit("imei").alias("id_type"), F.sha2(F.col("id").cast("string"), 512).alias("v"))
    mapping = feed.select(F.col("key").alias("id"), F.lit("unicom").alias("source"), F.lit("imei").alias("id_type")).distinct()
    snapshot = mapping.select(*[F.col(c) if c in mapping.columns else F.lit("x").alias(c) for c in MAPPING_COLUMNS])
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = resolve_keys(feed.repartition(8), snapshot)
        assert len(joined.collect()) == 40_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
