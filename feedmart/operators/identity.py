"""Id mappings: snapshot selection, pruning and resolution of feed ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bloom filter of feed keys: bits in a part (one bitmap), bits set and reserved for each key, and the largest size.
PART_BITS, BITS_PER_KEY, BITS_RESERVED, FILTER_BYTES = 32768, 4, 16, 64 << 20

MAPPING_COLUMNS = ["id", "value_md5_14", "value_md5_15", "pid", "plat", "pid_ltm",
                   "province_cn", "carrier", "id_type", "source", "version"]


def selected_versions(id_mapping: DataFrame, version: str | None = None,
                      sources: list[str] | None = None) -> DataFrame:
    """(id_type, source, version) of the snapshot to use per id type and source:
    the pinned version, or else the greatest version text."""
    m = id_mapping
    if sources:
        m = m.where(F.col("source").isin(sources))
    if version is not None:
        return m.where(F.col("version") == version).select("id_type", "source", "version").distinct()
    return m.groupBy("id_type", "source").agg(F.max("version").alias("version"))


def pinned_versions(id_mapping: DataFrame, version: str | None = None,
                    sources: list[str] | None = None) -> list[tuple[str, str, str]]:
    """The selected (id_type, source, version) names: one per id type and carrier."""
    return sorted(tuple(r) for r in selected_versions(id_mapping, version, sources).collect())


def snapshot_rows(id_mapping: DataFrame, pins: list[tuple[str, str, str]]) -> DataFrame:
    """Mapping rows of named snapshots.  The names are literals, so the scan skips other versions."""
    chosen = F.lit(False)
    for id_type, source, version in pins:
        chosen = chosen | ((F.col("id_type") == id_type) & (F.col("source") == source) & (F.col("version") == version))
    return id_mapping.where(chosen)


def mapping_snapshots(id_mapping: DataFrame, version: str | None = None,
                      sources: list[str] | None = None) -> DataFrame:
    """All mapping rows of the selected snapshot of every (id_type, source)."""
    return snapshot_rows(id_mapping, pinned_versions(id_mapping, version, sources))


def latest_mapping_snapshot(id_mapping: DataFrame, id_type: str, source: str,
                            version: str | None = None) -> DataFrame:
    """One snapshot: the pinned version, or the latest of an id type and an exactly
    matched source.  No rows when the partition is absent."""
    m = id_mapping.where((F.col("id_type") == id_type) & (F.col("source") == source))
    return mapping_snapshots(m, version).select(*MAPPING_COLUMNS)


def resolve_keys(feed: DataFrame, snapshot: DataFrame, how: str = "inner") -> DataFrame:
    """Join feed rows (columns key, map_source, id_type) to snapshot rows.

    The snapshot's columns come back with an ``m_`` prefix.  NULL and '' keys
    never match.  One device id may carry a large share of the rows: adaptive
    execution splits its partition.
    """
    m = snapshot.select(*[F.col(c).alias("m_" + c) for c in MAPPING_COLUMNS])
    f = feed.where(F.col("key").isNotNull() & (F.col("key") != ""))
    return f.join(m, (f["key"] == m["m_id"]) & (f["map_source"] == m["m_source"]) & (f["id_type"] == m["m_id_type"]), how)


def frequent_keys(feed: DataFrame, share: float = 0.01) -> list[str]:
    """Keys that carry more than ``share`` of the feed's rows: 1 / ``share`` at most."""
    counts = feed.where(F.col("key") != "").groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    total = feed.count()
    return [r[0] for r in counts.where(F.col("n") > share * total).select("key").collect()]


def device_name(id_type: str, source: str, key: str) -> Column:
    """One text for the three columns that a feed row is joined to its mapping by."""
    return F.concat_ws("|", id_type, source, key)


def resolve_keys_in_buckets(feed: DataFrame, snapshot: DataFrame) -> DataFrame:
    """``resolve_keys`` against a mapping stored in buckets by ``device_name``, which isn't shuffled.

    Only the feed moves, to the buckets.  A bucket can't be split, so the rows of frequent keys stay where they
    are and meet the few mapping rows of these keys in a broadcast.
    """
    frequent = frequent_keys(feed)
    m = snapshot.select("device", *[F.col(c).alias("m_" + c) for c in MAPPING_COLUMNS]).hint("merge")
    f = feed.where((F.col("key") != "") & ~F.col("key").isin(frequent))
    rest = f.withColumn("_device", device_name("id_type", "map_source", "key")).join(m, F.col("_device") == F.col("device"))
    rest = rest.drop("_device", "device")
    if not frequent:
        return rest
    few = F.broadcast(snapshot.where(F.col("id").isin(frequent)))
    return rest.unionByName(resolve_keys(feed.where(F.col("key").isin(frequent)), few))


def _filter_bits(key: Column, parts: int) -> tuple[Column, list[Column]]:
    """The part of the filter that a key belongs to, and its bits in that part."""
    h = F.xxhash64(key)
    bits = [F.pmod(F.shiftright(F.xxhash64(key, F.lit(i)), 20), F.lit(PART_BITS)) for i in range(BITS_PER_KEY)]
    return F.pmod(h, F.lit(parts)).cast("int"), bits


def key_filter(keys: DataFrame, parts: int) -> DataFrame:
    """A Bloom filter of the column ``key``: one row (part, bitmap) of 4 KB for each part in use."""
    part, bits = _filter_bits(F.col("key"), parts)
    placed = keys.select(part.alias("part"), F.explode(F.array(*bits)).alias("bit"))
    return placed.groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bitmap"))


def prefilter_mapping(snapshot: DataFrame, feed_keys: DataFrame) -> DataFrame:
    """``snapshot`` without most of the rows whose id is not among the feed's keys; all others stay.

    The keys' Bloom filter takes two bytes a key and is broadcast, so rows go before they are shuffled.  Beyond
    ``FILTER_BYTES`` it would no longer be small, and the snapshot comes back whole.
    """
    n = feed_keys.agg(F.approx_count_distinct("key")).first()[0]
    parts = max(1, -(-n * BITS_RESERVED // PART_BITS))
    if parts * PART_BITS // 8 > FILTER_BYTES:
        return snapshot
    part, bits = _filter_bits(F.col("id"), parts)
    held = F.lit(True)
    for bit in bits:
        byte = F.conv(F.hex(F.substring(F.col("_bitmap"), (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        held = held & (F.getbit(byte, (bit % 8).cast("int")) == 1)
    parts_of = key_filter(feed_keys.where("key IS NOT NULL"), parts).select(F.col("part").alias("_part"), F.col("bitmap").alias("_bitmap"))
    return snapshot.join(F.broadcast(parts_of), part == F.col("_part")).where(held).drop("_part", "_bitmap")


def mapping_for_feed(snapshot: DataFrame, feed_keys: DataFrame) -> DataFrame:
    """Mapping rows whose id occurs among the feed's keys; exact, each row once."""
    keys = feed_keys.select(F.col("key").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    likely = prefilter_mapping(snapshot, feed_keys)
    return likely.join(keys, likely["id"] == keys["_k"], "left_semi")


def mapping_version_diff(id_mapping: DataFrame, old: str, new: str) -> DataFrame:
    """Ids added or dropped between two snapshot versions, per id type and source."""
    flags = (id_mapping.where(F.col("version").isin(old, new))
             .groupBy("id_type", "source", "id")
             .agg(F.max(F.col("version") == old).alias("in_old"),
                  F.max(F.col("version") == new).alias("in_new")))
    return (flags.where(F.col("in_old") != F.col("in_new"))
            .select("id_type", "source", "id",
                    F.when(F.col("in_new"), F.lit("added")).otherwise(F.lit("dropped")).alias("change")))
