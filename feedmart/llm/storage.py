"""Intermediate tables in the shared folder, and joins that broadcast only what is proven small."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.session import scratch_path

BROADCAST_BYTES = 32 << 20


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back.

    The written table cuts the lineage, so a lost executor costs a re-read and
    not a recomputation, and nothing is computed twice.
    """
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, row_bytes: int) -> DataFrame:
    """Mark a stored table of fixed-width rows for broadcasting if all its rows fit the limit.

    The count comes from the file footers.  A larger table is left to a shuffled join.
    """
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df


def releasing(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``run`` for mapInArrow, after which Arrow gives the memory of its batches back.

    Spark keeps the worker process for later tasks, beside which this memory would lie idle.
    """
    def released(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()

    return released


def text_or_empty(name: str = "text"):
    return F.coalesce(F.col(name), F.lit(""))
