"""Feed-level jobs: normalised rows, tag items, packed fields, mappings and codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import profiles as P
from ..functions.imei import complete_imei
from ..operators import identity as I
from ..operators import tags as T
from ..sources import feeds
from ..sources.tables import Tables


def normalized_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every plain-layout row in the common (id, tag_list, version) + K shape."""
    return feeds.normalize_feedback(Tables(spark, data_dir)("tag_feed"))


def exploded_tag_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tag item of the plain feed (unicom_proxy has its own rules)."""
    return T.explode_tag_items(normalized_feedback(spark, data_dir))


def proxy_tag_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tag item of the unicom_proxy feed."""
    return T.explode_proxy_items(Tables(spark, data_dir)("tag_feed"))


def json_feed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id and tag list of the line and JSON feeds."""
    return feeds.json_feed_fields(Tables(spark, data_dir)("packed_feed"))


def latest_mapping_snapshot(spark: SparkSession, data_dir: str, id_type: str = "imei",
                            source: str = "unicom", version: str | None = None) -> DataFrame:
    """One id-mapping snapshot: pinned, or the latest of an id type and source."""
    return I.latest_mapping_snapshot(Tables(spark, data_dir)("id_mapping"), id_type, source, version)


def resolved_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every plain-feed row's id matched against its latest mapping snapshot."""
    t = Tables(spark, data_dir)
    feed = t("tag_feed").select(feeds.device_key(F.col("id")).alias("key"),
                                feeds.mapping_source(F.col("source")).alias("map_source"),
                                feeds.id_type(F.col("model_type")).alias("id_type"),
                                "source", "load_day", "model_type", "day")
    joined = I.resolve_keys(feed, I.mapping_snapshots(t("id_mapping")))
    return joined.select(F.col("key").alias("id"), "source", "load_day", "model_type", "day",
                         F.col("m_version").alias("version"), F.col("m_value_md5_14").alias("value_md5_14"),
                         F.col("m_pid").alias("pid"))


def mapping_for_feed(spark: SparkSession, data_dir: str, load_day: str = "20240315",
                     source: str = "unicom", id_type: str = "imei") -> DataFrame:
    """The mapping snapshot of a source shrunk to the ids of one day's feed."""
    t = Tables(spark, data_dir)
    prof = P.profile(source)
    snapshot = I.latest_mapping_snapshot(t("id_mapping"), id_type, prof.mapping_source)
    feed = (t(prof.table).where((F.col("load_day") == load_day) & (F.col("source") == source))
            .select(feeds.device_key(F.col("id")).alias("key")))
    return I.mapping_for_feed(snapshot, feed)


def mapping_version_diff(spark: SparkSession, data_dir: str, old: str = "20240201",
                         new: str = "20240301") -> DataFrame:
    """Ids added or dropped between two snapshot versions."""
    return I.mapping_version_diff(Tables(spark, data_dir)("id_mapping"), old, new)


def translated_scored_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored-feed codes translated through the daily dictionary ('' when unknown)."""
    t = Tables(spark, data_dir)
    return T.translate_daily(t("scored_feed"), t("tag_dictionary"))


def translate_tags_static(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered tag of the plain feed under its name in the source's static dictionary, NULL without one."""
    t = Tables(spark, data_dir)
    tags = normalized_feedback(spark, data_dir).select("id", F.explode(F.split("tag_list", ",", -1)).alias("tag"), *P.K)
    return T.translate_static(tags, t("static_dictionary").select("source", F.col("code").alias("tag_new"),
                                                                  F.col("name").alias("tag")))


def missing_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored-feed partitions without a tag dictionary."""
    t = Tables(spark, data_dir)
    return T.missing_dictionaries(t("scored_feed"), t("tag_dictionary"))


def rekey_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct scored-feed ids re-encrypted under the mapping's key."""
    return T.rekey_ids(Tables(spark, data_dir)("scored_feed"))


def complete_imeis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check digits for the mapping's 14-character device numbers.

    The mapping stores hashes, so the numbers to validate stand in as the first
    14 characters, with hex letters a-f read as digits 0-5 when the 15th
    character is a digit.  Malformed values get ``valid = false``.
    """
    v = F.col("value_md5_14")
    values = (Tables(spark, data_dir)("id_mapping").select("value_md5_14")
              .where(v.isNotNull() & (v != "")).distinct())
    head = F.substring(v, 1, 14)
    candidate = F.when(F.substring(v, 15, 1).rlike("^[0-9]$"), F.translate(head, "abcdef", "012345")).otherwise(head)
    with_c = values.withColumn("candidate", candidate)
    valid, imei15 = complete_imei(F.col("candidate"))
    return with_c.select("value_md5_14", "candidate", valid.alias("valid"), imei15.alias("imei15"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Plain rows in the common shape.
NORMALIZED_FEEDBACK_SQL = """
SELECT CASE WHEN source IN ('unicom_proxy', 'guangdong_mobile_proxy', 'jiangsu_mobile_new') THEN lower(trim(id))
            ELSE lower(id) END AS id,
       CASE WHEN source IN ('unicom_proxy', 'guangdong_mobile_proxy', 'jiangsu_mobile_new') THEN tag
            ELSE split_part(tag, '#', 1) END AS tag_list,
       CASE WHEN source IN ('unicom', 'henan_mobile') THEN tag_limit_version ELSE '' END AS tag_limit_version,
       load_day, CASE WHEN source = 'guangdong_mobile_new' THEN 'guangdong_mobile' ELSE source END AS source,
       model_type, day
FROM tag_feed"""

# Items of the plain feed except unicom_proxy.
EXPLODED_TAG_ITEMS_SQL = """
WITH n AS (""" + NORMALIZED_FEEDBACK_SQL + """ WHERE source <> 'unicom_proxy'),
p AS (SELECT id, unnest(string_split(tag_list, ',')) AS piece, tag_limit_version, load_day, source, model_type, day FROM n),
q AS (SELECT *, string_split(piece, ':') AS parts FROM p)
SELECT id, trim(replace(parts[1], '"', '')) AS tag,
       CASE WHEN len(parts) < 2 THEN 1 ELSE TRY_CAST(round(TRY_CAST(parts[2] AS DOUBLE)) AS INTEGER) END AS times,
       CASE WHEN len(parts) < 3 THEN 1 ELSE TRY_CAST(round(TRY_CAST(parts[3] AS DOUBLE)) AS INTEGER) END AS merge_times,
       tag_limit_version, load_day, source, model_type, day
FROM q"""

# Items of the unicom_proxy feed.
PROXY_TAG_ITEMS_SQL = """
WITH p AS (SELECT lower(trim(id)) AS id, unnest(string_split(replace(tag, '#', ''), ',')) AS piece,
                  load_day, source, model_type, day
           FROM tag_feed WHERE source = 'unicom_proxy'),
q AS (SELECT *, string_split(piece, ':') AS parts FROM p)
SELECT id, trim(replace(parts[1], '"', '')) AS tag,
       CASE WHEN len(parts) < 2 THEN 1 ELSE TRY_CAST(trunc(TRY_CAST(parts[2] AS DOUBLE)) AS INTEGER) END AS times,
       CASE WHEN len(parts) < 2 THEN 1 ELSE TRY_CAST(trunc(TRY_CAST(parts[2] AS DOUBLE)) AS INTEGER) END AS merge_times,
       load_day, source, model_type, day
FROM q"""

# Id and tag list of the line and JSON feeds.
JSON_FEED_FIELDS_SQL = """
WITH f AS (
  SELECT *, CASE WHEN source IN ('hebei_mobile', 'sichuan_mobile')
                 THEN string_split(CASE WHEN json_valid(data) THEN json_extract_string(data, '$.data') END, '|')
                 ELSE string_split(data, '|') END AS f
  FROM packed_feed)
SELECT lower(CASE WHEN source = 'sichuan_mobile' THEN f[4]
                  WHEN source = 'guangdong_mobile' THEN trim(f[1]) ELSE f[1] END) AS id,
       CASE WHEN source = 'hebei_mobile' THEN split_part(f[2], '#', 1)
            WHEN source = 'sichuan_mobile' THEN f[3] || ':1'
            WHEN source = 'guangdong_mobile' AND strpos(f[2], '#') > 0
            THEN trim(split_part(f[2], '#', 1)) || ':' || trim(substr(f[2], strpos(f[2], '#') + 1)) END AS tag_list,
       load_day, source, model_type, day
FROM f"""

# unicom's latest imei snapshot.
LATEST_MAPPING_SNAPSHOT_SQL = """
SELECT id, value_md5_14, value_md5_15, pid, plat, pid_ltm, province_cn, carrier, id_type, source, version
FROM id_mapping
WHERE id_type = 'imei' AND source = 'unicom'
  AND version = (SELECT max(version) FROM id_mapping WHERE id_type = 'imei' AND source = 'unicom')"""

# Plain-feed rows matched to their latest snapshot.
RESOLVED_IDS_SQL = """
WITH snap AS (
  SELECT m.* FROM id_mapping m
  JOIN (SELECT id_type, source, max(version) AS v FROM id_mapping GROUP BY 1, 2) x
    ON m.id_type = x.id_type AND m.source = x.source AND m.version = x.v),
f AS (
  SELECT lower(trim(id)) AS key, source, load_day, model_type, day,
         CASE WHEN model_type = 'idfa' THEN 'idfa' ELSE 'imei' END AS id_type,
         CASE WHEN source IN ('guangdong_mobile_new', 'guangdong_mobile_proxy') THEN 'guangdong_mobile'
              WHEN source = 'jiangsu_mobile_new' THEN 'jiangsu_mobile'
              WHEN source = 'unicom_proxy' THEN 'unicom' ELSE source END AS map_source
  FROM tag_feed)
SELECT f.key AS id, f.source, f.load_day, f.model_type, f.day, m.version, m.value_md5_14, m.pid
FROM f JOIN snap m ON m.id = f.key AND m.source = f.map_source AND m.id_type = f.id_type"""

# unicom's latest imei snapshot shrunk to the ids of its 2024-03-15 feed.
MAPPING_FOR_FEED_SQL = """
SELECT * FROM (""" + LATEST_MAPPING_SNAPSHOT_SQL + """) s
WHERE s.id IN (SELECT lower(trim(id)) FROM tag_feed WHERE load_day = '20240315' AND source = 'unicom' AND id IS NOT NULL)"""

# Ids added or dropped between 20240201 and 20240301.
MAPPING_VERSION_DIFF_SQL = """
WITH a AS (SELECT DISTINCT id_type, source, id FROM id_mapping WHERE version = '20240201'),
b AS (SELECT DISTINCT id_type, source, id FROM id_mapping WHERE version = '20240301')
SELECT id_type, source, id, 'added' AS change FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
UNION ALL
SELECT id_type, source, id, 'dropped' AS change FROM (SELECT * FROM a EXCEPT SELECT * FROM b)"""

# Scored rows with codes translated through the daily dictionary.
TRANSLATED_SCORED_TAGS_SQL = """
WITH d AS (SELECT load_day, source, model_type, trim(day) AS day, tag_new, max(tag) AS tag
           FROM tag_dictionary GROUP BY 1, 2, 3, 4, 5)
SELECT f.id, f.tag AS code, coalesce(d.tag, '') AS tag, f.score, f.load_day, f.source, f.model_type, f.day
FROM scored_feed f LEFT JOIN d
  ON d.load_day = f.load_day AND d.source = f.source AND d.model_type = f.model_type
 AND d.day = f.day AND d.tag_new = f.tag"""

# Scored partitions without a dictionary.
MISSING_DICTIONARIES_SQL = """
SELECT DISTINCT load_day, source, model_type, day FROM scored_feed f
WHERE NOT EXISTS (SELECT 1 FROM tag_dictionary d
                  WHERE d.load_day = f.load_day AND d.source = f.source AND d.model_type = f.model_type
                    AND trim(d.day) = f.day)"""

# Check digits of the stand-in device numbers.
COMPLETE_IMEIS_SQL = """
WITH v AS (SELECT DISTINCT value_md5_14 FROM id_mapping WHERE value_md5_14 IS NOT NULL AND value_md5_14 <> ''),
c AS (SELECT value_md5_14,
             CASE WHEN regexp_matches(substr(value_md5_14, 15, 1), '^[0-9]$')
                  THEN translate(substr(value_md5_14, 1, 14), 'abcdef', '012345')
                  ELSE substr(value_md5_14, 1, 14) END AS candidate FROM v),
k AS (SELECT *, regexp_replace(candidate, '\\s', '', 'g') AS cleaned FROM c),
s AS (SELECT *, regexp_matches(cleaned, '^[0-9]{14}$') AS valid FROM k),
t AS (SELECT *, CASE WHEN valid THEN (
        SELECT sum(CASE WHEN i % 2 = 0 THEN (2 * TRY_CAST(substr(cleaned, i, 1) AS INTEGER)) // 10
                                          + (2 * TRY_CAST(substr(cleaned, i, 1) AS INTEGER)) % 10
                        ELSE TRY_CAST(substr(cleaned, i, 1) AS INTEGER) END)
        FROM range(1, 15) r(i)) END AS total FROM s)
SELECT value_md5_14, candidate, valid,
       CASE WHEN valid THEN cleaned || CAST((10 - total % 10) % 10 AS VARCHAR) END AS imei15
FROM t"""
