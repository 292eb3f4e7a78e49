"""Streaming ingestion of the plain feed.

Files are read with a file stream source: each file is taken once, and the
checkpoint records which files and which micro-batches are done, so a restart
resumes without losing or repeating rows.  No watermark is set: late data
days are kept, since a load day can carry data days two weeks old.

Tag hits go through Spark's file sink, whose log names the files of finished
batches: readers of the folder never see part of a batch, nor a batch twice.
Running counts replace earlier ones, so each micro-batch overwrites its own
``batch_id=<n>`` folder and nothing else, also when it is repeated.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import profiles as P
from ..operators import tags as T
from ..operators.identity import resolve_keys, selected_versions, snapshot_rows
from ..plans.device_tags import DEFAULT_RUN_TIME
from ..plans.tag_hits_sql import HITS_SELECT, PLAIN_ITEMS_CTE, SNAPSHOT_CTE
from ..session import scratch_path
from ..sinks import is_folder, table_exists
from ..sources.tables import Tables


def feed_stream(spark: SparkSession, path: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet feed files under ``path`` (a folder, or one file)."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if not any(c in path for c in "*?[") and not is_folder(spark, path):
        # A single file: a file stream watches folders, so watch the file's
        # folder through a pattern that matches only this file.
        folder, name = os.path.split(path)
        path = f"{folder}/{name[:-1]}[{name[-1]}]"
        reader = reader.option("basePath", folder)
    return reader.parquet(path)


def run_stream(query_builder, checkpoint: str):
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _batch_writer(root: str, partition_keys: list[str] | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        writer = batch.write.mode("overwrite")
        if partition_keys:
            writer = writer.partitionBy(*partition_keys)
        writer.parquet(f"{root}/batch_id={batch_id}")
    return write


def _latest_per_key(updates: DataFrame, keys: list[str], value: str) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return updates.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(*keys, value)


def stream_partition_counts(spark: SparkSession, feed_path: str, state_dir: str,
                            files_per_trigger: int | None = None) -> DataFrame:
    """Running rows and distinct devices per raw partition of a streamed plain feed.

    Two stateful streaming aggregations run over the same files: rows per
    partition, and distinct (partition, device) pairs counted per partition.
    Both emit updated partitions each micro-batch.  The result is the latest
    emitted value per partition.
    """
    schema = spark.read.parquet(feed_path).schema
    key = F.lower(F.trim(F.col("id")))
    rows = feed_stream(spark, feed_path, schema, files_per_trigger).groupBy(*P.K).agg(
        F.count(F.lit(1)).alias("rows"))
    ids = (feed_stream(spark, feed_path, schema, files_per_trigger)
           .select(*P.K, key.alias("key")).where(F.col("key").isNotNull())
           .dropDuplicates([*P.K, "key"]).groupBy(*P.K).agg(F.count(F.lit(1)).alias("ids")))
    run_stream(rows.writeStream.outputMode("update").foreachBatch(_batch_writer(f"{state_dir}/rows")),
         f"{state_dir}/checkpoint_rows")
    run_stream(ids.writeStream.outputMode("update").foreachBatch(_batch_writer(f"{state_dir}/ids")),
         f"{state_dir}/checkpoint_ids")
    r = _latest_per_key(spark.read.parquet(f"{state_dir}/rows"), P.K, "rows")
    try:
        i = _latest_per_key(spark.read.parquet(f"{state_dir}/ids"), P.K, "ids")
    except Exception as err:  # no partition has a non-NULL id yet
        if "UNABLE_TO_INFER_SCHEMA" not in str(err) and "PATH_NOT_FOUND" not in str(err):
            raise
        i = spark.createDataFrame([], "load_day string, source string, model_type string, day string, ids bigint")
    j = r.join(i, [r[k].eqNullSafe(i[k]) for k in P.K], "left")
    return j.select(*[r[k] for k in P.K], r["rows"], F.coalesce(i["ids"], F.lit(0)).cast("bigint").alias("ids"))


def stored_pins(spark: SparkSession, id_mapping: DataFrame, path: str) -> list[tuple[str, str, str]]:
    """The (id_type, source, version) names a stream resolves against, chosen at its first start and kept at ``path``."""
    if not table_exists(spark, f"{path}/_SUCCESS"):
        selected_versions(id_mapping).coalesce(1).write.mode("overwrite").parquet(path)
    return [tuple(r) for r in spark.read.parquet(path).select("id_type", "source", "version").collect()]


def _resolve_by_partition(feed: DataFrame, snapshot: DataFrame) -> DataFrame:
    """``resolve_keys``, with the rows of a result partition brought together while tag lists are still packed.

    Otherwise every task would write a file in every partition.
    """
    return resolve_keys(feed, snapshot).hint("rebalance", *P.K)


def stream_feedback(spark: SparkSession, feed_path: str, mapping_path: str, out_dir: str,
                    run_time: datetime = DEFAULT_RUN_TIME, files_per_trigger: int | None = None) -> DataFrame:
    """Streams plain-feed files into the partitioned tag-hit table under ``out_dir``.

    Mapping versions are pinned at the first start and kept across restarts; each micro-batch is
    resolved against those snapshots and appended to the table, which is
    partitioned by the result key.  Returns the table as read back.
    """
    schema = spark.read.parquet(feed_path).schema
    mapping = spark.read.parquet(mapping_path)
    snapshot = snapshot_rows(mapping, stored_pins(spark, mapping, f"{out_dir}/mapping_versions"))
    table = f"{out_dir}/tag_result"

    stream = feed_stream(spark, feed_path, schema, files_per_trigger)
    hits = T.resolve_tag_hits(T.prepare_plain(stream), mapping, run_time, snapshot=snapshot, join=_resolve_by_partition)
    run_stream(hits.writeStream.format("parquet").option("path", table).partitionBy(*P.K), f"{out_dir}/checkpoint")
    return read_tag_results(spark, table)


def read_tag_results(spark: SparkSession, table: str) -> DataFrame:
    """The tag-hit table as written by the stream; partition values stay text."""
    return spark.read.schema(T.TAG_RESULT_SCHEMA).parquet(table).select(*T.TAG_RESULT_COLUMNS)


def stream_partition_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition counts of a data folder's plain feed, streamed from scratch."""
    return stream_partition_counts(spark, Tables(spark, data_dir).path("tag_feed"),
                                   scratch_path(spark, "stream-partition-counts"))


def stream_feedback_job(spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Tag hits of a data folder's plain feed, streamed from scratch."""
    t = Tables(spark, data_dir)
    return stream_feedback(spark, t.path("tag_feed"), t.path("id_mapping"),
                           scratch_path(spark, "stream-feedback"), run_time)


# Rows and distinct devices per partition of the whole plain feed.
STREAM_PARTITION_COUNTS_SQL = """
SELECT load_day, source, model_type, day, count(*) AS rows, count(DISTINCT lower(trim(id))) AS ids
FROM tag_feed GROUP BY load_day, source, model_type, day"""

# Tag hits of the whole plain feed against the latest snapshots.
STREAM_FEEDBACK_SQL = ("WITH " + SNAPSHOT_CTE + "," + PLAIN_ITEMS_CTE.format(scope="TRUE")
                       + HITS_SELECT.format(items="plain_items"))
