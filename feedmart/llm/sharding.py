"""Random sharding as a two-pass external shuffle.

The first pass scatters the records uniformly over buckets that fit in memory, by
a seeded hash of their id.  The second pass loads one bucket at a time, shuffles it
(Fisher-Yates) and writes it.  The buckets laid end to end are one random order of
the whole table, which is cut into equal shards.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.storage import text_or_empty
from feedmart.session import scratch_path

ADDED = ("shard", "slot", "size", "bucket")


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, path: str, shards: int = 40,
                        seed: int = 20240301, bucket_bytes: int = 24 << 20) -> DataFrame:
    """Write all rows of ``docs`` to ``path``, one folder per shard, and return the written table.

    The shards' row counts differ by at most one.  ``slot`` counts the rows of a
    shard from 0 without gaps and is their random order; ``size`` is the text's
    UTF-8 length plus 16.  All columns are kept, except that input columns named
    shard, slot, size or bucket are replaced.  NULL and empty texts are rows like any
    other.  Equal rows are told apart by their place only.  An empty table gives no
    shards.  The same input, seed and bucket size give the same result, also when
    tasks are repeated.
    """
    rows = docs.drop(*ADDED).withColumn("size", F.octet_length(text_or_empty()).cast("long") + 16)
    total = rows.agg(F.sum("size")).first()[0] or 0
    buckets = max(1, math.ceil(total / bucket_bytes))
    scattered = rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(buckets)).cast("int"))
    counts = np.zeros(buckets + 1, dtype=np.int64)
    for bucket, n in scattered.groupBy("bucket").count().collect():
        counts[bucket + 1] = n
    starts = np.cumsum(counts)
    n_rows = int(starts[-1])

    def shuffled(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        table = table.drop_columns("bucket").sort_by([("doc_id", "ascending"), ("size", "ascending")])
        order = np.random.default_rng([seed, bucket]).permutation(table.num_rows)
        place = starts[bucket] + np.arange(table.num_rows)
        shard = place * shards // max(n_rows, 1)
        first = -(-shard * n_rows // shards)
        return table.take(order).append_column("shard", pa.array(shard, pa.int32())).append_column(
            "slot", pa.array(place - first, pa.int64()))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + ", shard int, slot bigint"
    shuffled_rows = scattered.groupBy("bucket").applyInArrow(shuffled, schema)
    shuffled_rows.write.partitionBy("shard").parquet(path)
    return spark.read.schema(shuffled_rows.schema).parquet(path)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shuffle all documents into 40 shards of equal row counts and list where each went."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    written = shuffle_into_shards(spark, docs, scratch_path(spark, "shards"))
    return written.select(
        "doc_id", "size", F.crc32(text_or_empty().cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
