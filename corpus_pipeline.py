"""From raw documents to token ids: toxic documents out, repeated lines and near copies out, sources mixed, text encoded.

Each stage reads what the one before it wrote.  All but the last return the columns of documents.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm import line_dedup, near_dedup, piece_codec, source_mixing, toxicity
from feedmart.llm.storage import broadcast_if_small, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below 0.3; all of them if the labels don't suffice to learn a score."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~toxicity.held_out())
    model = toxicity.learn(spark, docs, labels)
    if not model.fitted:
        return docs
    scored = toxicity.with_toxicity(docs, model)
    return scored.filter("toxicity < 0.3").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated lines; those of which nothing is left go, empty ones stay as they are."""
    cleaned = line_dedup.without_repeated_lines(spark, docs)
    cleaned = cleaned.filter((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    found = near_dedup.near_duplicates(spark, docs)
    gone = stored(spark, found.filter("NOT kept").select("doc_id"), "near-copies")
    return docs.join(broadcast_if_small(gone, 8), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that sources are nearly even; those of rare sources may come more than once."""
    times = source_mixing.mixed_sources(spark, docs).select("doc_id")
    return docs.join(times, "doc_id").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return piece_codec.encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, writing the result of each."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
