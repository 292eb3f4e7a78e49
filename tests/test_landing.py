"""Landing: rules claim files and give their days, lines become raw rows, files and dictionaries are handed over once.

All paths, ids and lines here are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from feedmart import profiles as P
from feedmart.operators.tags import translate_static
from feedmart.plans import landing as jobs
from feedmart.sources import landing as L
from feedmart.sources.tables import Tables

NOW = datetime(2024, 3, 15, 12)
RULES = [
    (1, "unicom", "common", "norm", r"/landing/unicom/{load_day}/b\d/feed_x_{data_day}_\d+\.txt", 0, 0, "keep", "id|tag|tag_limit_version", None, None),
    (2, "unicom", "statistics", "dt", r"/landing/stat/{load_day_time1}/tw_\d{8}_s_{data_day}\.txt", 0, 1, "keep", "id|tag", 2, None),
    (3, "henan_mobile", "common", "norm", r"/landing/henan/{load_day}/h_{data_day}\.txt", 0, 0, "json", "id|tag", None, None),
    (4, "anhui_mobile", "common", "norm", r"/landing/anhui/{load_day}/a_{data_day}\.txt", 0, 0, "fold", "id|tag", None, None),
    (5, "telecom", "common", "dt", r"/landing/telecom/{load_day_time2}/txt\.{load_day_time2}_\d+\.txt", -1, 0, "pair", "id|tag", None, None),
    (6, "guangdong_mobile", "common", "norm", r"/landing/gd/{load_day}/g_{data_day}\.txt", -1, 0, "keep", "data", None, None),
    (7, "unicom_proxy", "generic", "norm", r"/landing/proxy/{load_date}/p_\d+\.txt", -2, 1, "colons", "id|tag", None, None),
    (8, "shandong_mobile", "common", "nld", r"/landing/shandong/{load_day}/b\d/s_{data_day}\.txt", 0, 0, "keep", "id|tag|score", None, "{data_day}_tag_map.txt"),
]
RULE_SCHEMA = ("rule_id long, source string, model_type string, scan_mode string, path_pattern string, day_shift int, "
               "skip_lines int, line_rule string, fields string, version_token int, dictionary_name string")


@pytest.fixture()
def rules(spark):
    return spark.createDataFrame(RULES, RULE_SCHEMA)


def listed(spark, rows):
    return spark.createDataFrame([(p, s, NOW, at) for p, s, at in rows], "path string, size long, modified timestamp, listed_at timestamp")


@pytest.mark.parametrize("path, expected", [
    ("/landing/unicom/20240315/b0/feed_x_20240313_7.txt", (1, "20240315", "20240313", None)),
    ("/landing/stat/20240315-010203/tw_20240314_s_20240312.txt", (2, "20240315", "20240312", "20240314")),
    ("/landing/telecom/20240301140000/txt.20240301140001_3.txt", (5, "20240301", "20240229", None)),
    ("/landing/telecom/20240301140000/txt.20240302140001_3.txt", None),
    ("/landing/gd/20240315/g_20240301.txt", (6, "20240315", "20240229", None)),
    ("/landing/gd/20240315/g_20249901.txt", (6, "20240315", None, None)),
    ("/landing/gd/20241399/g_20240301.txt", None),
    ("/landing/proxy/2024-03-15/p_1.txt", (7, "20240315", "20240313", None)),
    ("/landing/shandong/20240315/b0/s_20240314.txt", (8, "20240315", "20240314", None)),
    ("/landing/shandong/20240314/b0/s_20240314.txt", None),
    ("/landing/unicom/20240315/b0/feed_x_20240313_7.txt.tmp", None),
])
def test_rules_give_days_and_versions(spark, rules, path, expected):
    rows = L.claimed_files(listed(spark, [(path, 1, NOW)]), rules).select("rule_id", "load_day", "day", "tag_limit_version")
    assert [tuple(r) for r in rows.collect()] == ([expected] if expected else [])


def test_every_layout_becomes_raw_rows(spark, rules, tmp_path):
    day = "20240315"
    delivered = {
        "unicom/20240315/b0/feed_x_20240313_7.txt": "i1|A1:2,B2#0$|v1|surplus\n\ni2",
        "stat/20240315-010203/tw_20240314_s_20240312.txt": "id|tag\ni3|C3:1",
        "henan/20240315/h_20240314.txt": '{"data":"i4|\\"D4\\"","day":"x"}\n{"data":"i5|E5","da\n{"day":"x"}',
        "anhui/20240315/a_20240314.txt": "i6|F6|3\ni7|G7",
        "telecom/20240315140000/txt.20240315140000_1.txt": "i8,H8,9\ni9",
        "gd/20240315/g_20240315.txt": "i10|I1#2",
        "proxy/2024-03-15/p_1.txt": "header\ni11|J1,3",
    }
    for name, text in delivered.items():
        file = tmp_path / "landing" / name
        file.parent.mkdir(parents=True)
        file.write_text(text)
    lines = L.read_lines(spark, [str(tmp_path / "landing" / n) for n in delivered])
    lines = lines.withColumn("path", F.regexp_extract("path", "(/landing/.*)$", 1))
    got = L.raw_rows(lines, rules).orderBy("rule_id", "line_no").select("rule_id", "line_no", *L.RAW_COLUMNS, "load_day", "day")
    assert [tuple(r) for r in got.collect()] == [
        (1, 1, "i1", "A1:2,B2#0$", "v1", None, None, day, "20240313"), (1, 2, "", None, None, None, None, day, "20240313"),
        (1, 3, "i2", None, None, None, None, day, "20240313"),
        (2, 2, "i3", "C3:1", "20240314", None, None, day, "20240312"),
        (3, 1, "i4", "D4", None, None, None, day, "20240314"),
        (4, 1, "i6", "F6:3", None, None, None, day, "20240314"), (4, 2, "i7", "G7:", None, None, None, day, "20240314"),
        (5, 1, "i8", "H8", None, None, None, day, "20240314"), (5, 2, "i9", "", None, None, None, day, "20240314"),
        (6, 1, None, None, None, None, "i10|I1#2", day, "20240314"),
        (7, 2, "i11", "J1:3", None, None, None, day, "20240313"),
    ]


def test_results_wait_for_their_dictionary(spark, rules):
    early, late = NOW - timedelta(days=1), NOW
    area = "/landing/shandong/20240315"
    manifest = listed(spark, [
        (f"{area}/b0/s_20240313.txt", 5, early), (f"{area}/b1/20240313_TAG_MAP.txt", 5, late),
        (f"{area}/b1/s_20240314.txt", 5, early), (f"{area}/b0/20240314_tag_map.txt", 5, early),
        (f"{area}/b1/20240314_tag_map.txt", 5, early), (f"{area}/b0/s_20240312.txt", 5, late),
        (f"{area}/b0/20240312_tag_map.txt.tmp", 5, late),
        ("/landing/gd/20240301/g_20240301.txt", 5, late), ("/landing/gd/20240315/g_20240302.txt", 5, late),
        ("/landing/gd/20240315/g_20240302.txt", 9, late + timedelta(hours=1)), ("/landing/gd/20240315/g_20240303.txt", 0, late),
    ])
    ready = L.ready_files(manifest, rules)
    pairs = {r.path[-12:]: r.dictionary_path[len(area):] for r in ready.where("rule_id = 8").collect()}
    assert pairs == {"20240313.txt": "/b1/20240313_TAG_MAP.txt", "20240314.txt": "/b1/20240314_tag_map.txt"}
    batches = L.file_batches(ready.where(F.col("ready_at") >= F.lit(NOW))).orderBy("source").collect()
    assert [(b.source, b.load_day, b.n_files, b.bytes) for b in batches] == [
        ("guangdong_mobile", "20240301", 1, 5), ("shandong_mobile", "20240315", 1, 5)]


def test_landing_again_adds_no_rows(spark, small_dir, scratch_dir):
    query = jobs.load_raw_feeds(spark, small_dir).where("load_day BETWEEN '20240314' AND '20240315'")
    for _ in range(2):
        done = jobs.run_raw_feeds(spark, small_dir, scratch_dir, lookback_days=1)
        tables = [Tables(spark, small_dir, scratch_dir)(name) for name in P.LAYOUT_TABLES.values()]
        assert sum(t.count() for t in tables) == query.count() > 0
    assert done["load_days"]


def test_one_host_version_is_current(spark, small_dir, scratch_dir):
    found = jobs.load_dimension(spark, small_dir)
    jobs.run_dimension(spark, small_dir, scratch_dir)
    assert sorted(spark.table("current_hosts").collect()) == sorted(found.collect())
    assert found.where("host = '' OR host <> trim(host) OR version <> '20240301.1000'").count() == 0


def test_static_names_keep_the_suffix(spark):
    keys = "20240315 AS load_day, 'unicom' AS source"
    tags = spark.sql(f"SELECT {keys}, explode(array('A1:3', 'B2', 'C3:1', '')) AS tag")
    names = spark.createDataFrame([("unicom", "A1", "cars"), ("unicom", "B2", "bikes"), ("unicom", "C3", None),
                                   ("telecom", "C3", "ships")], "source string, tag_new string, tag string")
    assert {(r.code, r.tag) for r in translate_static(tags, names).collect()} == {
        ("A1", "cars:3"), ("B2", "bikes"), ("C3", None), ("", None)}
