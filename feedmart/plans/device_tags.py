"""Tag resolution jobs: raw feeds of one load day to the tag-hit fact table."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import profiles as P
from ..functions.dates import day_range
from ..operators import ledger as L
from ..operators import tags as T
from ..operators.identity import device_name, resolve_keys_in_buckets, selected_versions
from ..operators.joins import null_safe_join
from ..sinks import (bucketed_table, overwrite_partitions, read_latest, read_partitioned, rewrite_table,
                     write_buckets)
from ..sources import feeds
from ..sources.tables import Tables
from .ledger import ledger_with_arrivals

DEFAULT_RUN_TIME = datetime(2024, 3, 16, 2, 0, tzinfo=timezone.utc)


def _day_scope(df: DataFrame, load_days, source=None) -> DataFrame:
    out = df if load_days is None else df.where(F.col("load_day").isin(list(load_days)))
    if source is not None:
        out = out.where(F.col("source") == source)
    return out


def prepared_feeds(tables: Tables, load_days, sources=None, translated_only: bool = False) -> DataFrame:
    """Prepared (still packed) rows of some sources, or of all, over some load days (None: all of them).

    ``translated_only`` leaves out scored partitions that have no tag dictionary.
    """
    wanted = {layout: [s for s in sources or P.SOURCE_LAYOUTS if P.profile(s).layout == layout]
              for layout in (P.PLAIN, P.SCORED, P.UNSCORED, P.PACKED)}
    out = None
    for layout, names in wanted.items():
        if not names:
            continue
        feed = _day_scope(tables(P.LAYOUT_TABLES[layout]), load_days).where(F.col("source").isin(names))
        if layout == P.PLAIN:
            rows = T.prepare_plain(feed)
        elif layout == P.SCORED:
            dictionary = _day_scope(tables("tag_dictionary"), load_days)
            if translated_only:
                feed = feed.join(T.missing_dictionaries(feed, dictionary), P.K, "left_anti")
            rows = T.prepare_scored(feed, dictionary)
        else:
            rows = T.prepare_unscored(feed) if layout == P.UNSCORED else T.prepare_packed(feed)
        out = rows if out is None else out.unionByName(rows)
    return out


def _partition():
    # Stored folders know no difference between '' and NULL.
    return F.concat_ws("/", *[F.coalesce(k, F.lit("")) for k in P.K])


def unfinished_partitions(tables: Tables, load_days, sources: list[str], stored: DataFrame, ledger: DataFrame) -> list[str]:
    """Result partitions that have to be calculated, although some results are stored.

    A partition is finished if the run ledger says so for all raw partitions that it holds, and it has stored rows.
    """
    raw = None
    for name in sorted({P.profile(s).table for s in sources}):
        part = _day_scope(tables(name), load_days).where(F.col("source").isin(sources)).select(*P.K).distinct()
        raw = part if raw is None else raw.unionByName(part)
    finished = ledger.where("row_type = 1 AND feedback_type = 'tag_result' AND calculated = 1 AND succeeded = 1")
    done = finished.select(_partition().alias("_raw")).distinct().withColumn("_done", F.lit(True))
    there = stored.select(_partition().alias("_stored")).distinct()
    found = raw.withColumn("_raw", _partition()).withColumn("source", feeds.result_source(F.col("source")))
    found = found.join(done, "_raw", "left").withColumn("_part", _partition()).join(there, F.col("_part") == F.col("_stored"), "left")
    return [r[0] for r in found.where("_done IS NULL OR _stored IS NULL").select("_part").distinct().collect()]


def _hits(tables: Tables, sources: list[str] | None, load_days, run_time: datetime, version: str | None,
          translated_only: bool, results: str | None) -> DataFrame:
    load_days = load_days and list(load_days)
    prepared = prepared_feeds(tables, load_days, sources, translated_only)

    def resolved(rows: DataFrame) -> DataFrame:
        names = sources and [P.profile(s).mapping_source for s in sources]
        return T.resolve_tag_hits(rows, tables("id_mapping"), run_time, version, names)

    stored = read_partitioned(tables.spark, f"{results}/tag_result") if results and version is None else None
    ledger = stored and read_latest(tables.spark, f"{results}/run_ledger")
    sources = sources or list(P.SOURCE_LAYOUTS)
    names = {P.profile(s).result_source for s in sources}
    # A result partition can hold the rows of two feeds, which can't be told apart any more.
    mixed = [s for s in P.SOURCE_LAYOUTS if s not in sources and P.profile(s).result_source in names]
    if ledger is None or mixed:
        return resolved(prepared)
    stored = _day_scope(stored, load_days).where(F.col("source").isin(sorted(names))).select(*T.TAG_RESULT_COLUMNS)
    todo = unfinished_partitions(tables, load_days, sources, stored, ledger)
    if not todo:
        return stored
    missing = _partition().isin(todo)
    return stored.where(~missing).unionByName(resolved(prepared.where(missing)))


def tag_hits(tables: Tables, source: str, load_days, run_time: datetime = DEFAULT_RUN_TIME,
             version: str | None = None, results: str | None = None, translated_only: bool = False) -> DataFrame:
    """Tag hits of one source over the given load days.

    ``results`` names the folder where the daily job keeps its tables.  Partitions finished there are read, only
    the others are resolved.
    """
    return _hits(tables, [source], load_days, run_time, version, translated_only, results)


def all_tag_hits(tables: Tables, load_days, run_time: datetime = DEFAULT_RUN_TIME, version: str | None = None,
                 translated_only: bool = False, results: str | None = None) -> DataFrame:
    """Tag hits of every source over the given load days (None: all of them), in one plan with a single
    mapping join for all layouts.  ``results`` as in ``tag_hits``."""
    return _hits(tables, None, load_days, run_time, version, translated_only, results)


def device_tags_plain(spark: SparkSession, data_dir: str, load_day: str = "20240315",
                      source: str = "unicom", version: str | None = None,
                      run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """One plain-layout source's feed of one load day, resolved to tag hits."""
    if P.profile(source).layout != P.PLAIN:
        raise ValueError(f"{source!r} is not a plain-layout source")
    return tag_hits(Tables(spark, data_dir), source, [load_day], run_time, version)


def device_tags_scored(spark: SparkSession, data_dir: str, load_day: str = "20240315",
                       version: str | None = None, run_time: datetime = DEFAULT_RUN_TIME,
                       check_dictionaries: bool = True) -> DataFrame:
    """The scored feed of one load day: ids re-keyed, codes translated, resolved.

    Stops with an error when a partition of the day has no tag dictionary.
    """
    tables = Tables(spark, data_dir)
    if check_dictionaries:
        missing = T.missing_dictionaries(_day_scope(tables("scored_feed"), [load_day]),
                                         _day_scope(tables("tag_dictionary"), [load_day]))
        first = missing.orderBy(*P.K).limit(5).collect()
        if first:
            raise RuntimeError("no tag dictionary for partitions: "
                               + ", ".join("/".join(str(v) for v in r) for r in first))
    return tag_hits(tables, "shandong_mobile", [load_day], run_time, version)


def device_tags_unscored(spark: SparkSession, data_dir: str, load_day: str = "20240315",
                         source: str = "telecom", version: str | None = None,
                         run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """An unscored telecom feed of one load day: each delivered tag is one visit."""
    if source not in P.UNSCORED_SOURCES:
        raise ValueError(f"{source!r} is not an unscored source")
    return tag_hits(Tables(spark, data_dir), source, [load_day], run_time, version)


def device_tags_packed(spark: SparkSession, data_dir: str, load_day: str = "20240315",
                       source: str = "hebei_mobile", version: str | None = None,
                       run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """A line or JSON feed of one load day, parsed per dialect and resolved."""
    if source not in P.PACKED_SOURCES:
        raise ValueError(f"{source!r} is not a line or JSON source")
    return tag_hits(Tables(spark, data_dir), source, [load_day], run_time, version)


def daily_tag_results(spark: SparkSession, data_dir: str, load_day: str = "20240315",
                      version: str | None = None, run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Tag hits of every source that delivered on a load day, as one table."""
    return all_tag_hits(Tables(spark, data_dir), [load_day], run_time, version)


def run_mapping_buckets(spark: SparkSession, data_dir: str, out_dir: str, buckets: int = 256) -> str:
    """Store all id mappings in buckets by device, for ``run_device_tags`` with ``mapping=(out_dir, buckets)``.

    Every daily join then reads the buckets as they are, instead of shuffling the mapping again.
    """
    mapping = Tables(spark, data_dir)("id_mapping").withColumn("device", device_name("id_type", "source", "id"))
    return write_buckets(mapping, f"{out_dir}/id_mapping", "device", buckets)


def bucketed_mapping(spark: SparkSession, data_dir: str, out_dir: str, buckets: int) -> DataFrame:
    """The id mappings stored by ``run_mapping_buckets``."""
    schema = Tables(spark, data_dir)("id_mapping").withColumn("device", F.lit("")).schema
    return spark.table(bucketed_table(spark, f"{out_dir}/id_mapping", schema, "device", buckets))


def run_device_tags(spark: SparkSession, data_dir: str, out_dir: str, source: str | None, load_day: str,
                    force: bool = False, version: str | None = None, run_time: datetime = DEFAULT_RUN_TIME,
                    feedback_type: str = "tag_result", unmapped_as_empty: bool = False, landed: str | None = None,
                    mapping: tuple[str, int] | None = None) -> dict:
    """The daily tag-resolution job of one source, or of all (``source`` None), with its writes.

    Records the day's arrivals in the run ledger, takes the raw partitions not yet calculated for this target (all
    with ``force``), overwrites their output partitions below ``out_dir`` (emptying those without hits), and marks
    them calculated and succeeded in the ledger's next version.

    A partition is blocked when the id mapping has no snapshot for it, or when scored tags have no dictionary.  The
    job of one source then fails before it writes.  The job of all sources leaves blocked partitions pending, does the
    others, and returns the blocked ones.  With ``unmapped_as_empty`` a partition without a snapshot isn't blocked but
    has no hits.  Feeds that share a result source are written together, since an output
    partition can hold rows of both.  ``landed`` names the folder of the landing job, if the raw feeds come from there,
    and ``mapping`` the folder and number of buckets of ``run_mapping_buckets``.
    """
    t = Tables(spark, data_dir, landed)
    sources = [source] if source else list(P.SOURCE_LAYOUTS)
    arrived = None
    for table in sorted({P.profile(s).table for s in sources}):
        part = _day_scope(t(table), [load_day]).where(F.col("source").isin(sources)).select(*P.K).distinct()
        arrived = part if arrived is None else arrived.unionByName(part)
    ledger = ledger_with_arrivals(spark, data_dir, out_dir, arrived, sources, load_day, run_time, feedback_type)
    pending = L.pending_partitions(arrived, ledger, feedback_type, force).cache()

    snapshots = selected_versions(t("id_mapping"), version).select(F.col("source").alias("_source"), "id_type")
    needs = pending.withColumn("_source", feeds.mapping_source(F.col("source"))).withColumn(
        "id_type", feeds.id_type(F.col("model_type")))
    unmapped = needs.join(snapshots, ["_source", "id_type"], "left_anti").select(*P.K)
    scored = pending.where(F.col("source").isin(P.sources_of(P.SCORED)))
    untranslated = T.missing_dictionaries(scored, _day_scope(t("tag_dictionary"), [load_day]))
    reasons = {"no tag dictionary": untranslated}
    if not unmapped_as_empty:
        reasons[f"no id-mapping snapshot {version or ''}"] = unmapped
    blocked = {why: [tuple(r) for r in rows.collect()] for why, rows in reasons.items()}
    if source and any(blocked.values()):
        pending.unpersist()
        raise RuntimeError("; ".join(f"{why} for {rows}" for why, rows in blocked.items() if rows))

    stopped = [p for rows in blocked.values() for p in rows]
    partitions = [r for r in pending.collect() if tuple(r) not in stopped]
    result = {"partitions": len(partitions), "blocked": stopped}
    if partitions:
        done = spark.createDataFrame(partitions, pending.schema)
        targets = done.withColumn("source", feeds.result_source(F.col("source"))).distinct()
        written = {P.profile(p["source"]).result_source for p in partitions}
        together = [s for s in P.SOURCE_LAYOUTS if P.profile(s).result_source in written]
        prepared = null_safe_join(prepared_feeds(t, [load_day], together), F.broadcast(targets), list(P.K), "left_semi")
        if mapping:
            buckets = bucketed_mapping(spark, data_dir, *mapping)
            hits = T.resolve_tag_hits(prepared, buckets, run_time, version, join=resolve_keys_in_buckets)
        else:
            hits = T.resolve_tag_hits(prepared, t("id_mapping"), run_time, version)
        result["table"] = overwrite_partitions(hits, f"{out_dir}/tag_result", P.K, [r.asDict() for r in targets.collect()])
        ledger = L.record_outcomes(ledger, pending, done, done, feedback_type, run_time)
    if partitions or not source:
        result["ledger"] = rewrite_table(ledger, f"{out_dir}/run_ledger")
    pending.unpersist()
    return result


def backfill_tag_results(spark: SparkSession, data_dir: str, start: str = "20240310", end: str = "20240315",
                         old: str = "20240201", new: str = "20240301") -> DataFrame:
    """What a new id-mapping version changes in the tag results of a range of load days.

    Hits and distinct ids per partition, once with all mappings pinned to ``old`` and once to ``new``.  A feed
    without a pinned snapshot resolves nothing; scored partitions without a tag dictionary are left out.
    """
    t = Tables(spark, data_dir)
    names, sides = ["old_hits", "new_hits", "old_ids", "new_ids"], None
    for side, version in (("old", old), ("new", new)):
        hits = all_tag_hits(t, day_range(start, end), version=version, translated_only=True)
        found = {f"{side}_hits": F.count(F.lit(1)), f"{side}_ids": F.count_distinct("id")}
        counts = hits.groupBy(*P.K).agg(*(found.get(n, F.lit(0)).cast("bigint").alias(n) for n in names))
        sides = counts if sides is None else sides.unionByName(counts)
    return sides.groupBy(*P.K).agg(*(F.sum(n).alias(n) for n in names))


def run_backfill(spark: SparkSession, data_dir: str, out_dir: str, start: str = "20240310", end: str = "20240315",
                 version: str = "20240301", run_time: datetime = DEFAULT_RUN_TIME) -> list[dict]:
    """Recalculate the tag results of a range of load days with one id-mapping version.

    Runs the daily job of all sources for each load day, also over partitions calculated before.  Fails before it
    writes anything when the id mapping has no rows of ``version``.
    """
    if Tables(spark, data_dir)("id_mapping").where(F.col("version") == version).isEmpty():
        raise RuntimeError(f"no id-mapping snapshot {version}")
    return [run_device_tags(spark, data_dir, out_dir, None, day, force=True, version=version, run_time=run_time,
                            unmapped_as_empty=True) for day in day_range(start, end)]
