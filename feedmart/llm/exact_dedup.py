"""Exact de-duplication through an extendible-hash index kept on shared files.

The index holds one small entry per document: a 64-bit hash of the text without
ASCII white space, its digest, and the document's id.  Documents whose hash occurs
once are finished without moving their text.  For the others, a directory maps the
leading bits of the hash to buckets; it doubles until no bucket holds more than its
capacity of different hashes.  One task owns each bucket: it chains the texts below
their hash and compares them byte for byte, so colliding texts stay apart.  Copies
are folded before they are sent to the owner, and its decisions, which hold no text,
reach the copies through their digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.storage import broadcast_if_small, stored, text_or_empty

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def split_directory(sizes: dict[int, int], capacity: int, max_depth: int) -> list[tuple[int, int]]:
    """(slot, bucket) for each used slot of a directory of ``max_depth`` bits.

    Starts from one bucket and splits every overfull one by its next bit.  A
    bucket at the full depth is not split further and grows its chain instead.
    """
    buckets, todo = [], [(0, 0, sorted(sizes))]
    while todo:
        depth, prefix, slots = todo.pop()
        if depth == max_depth or sum(sizes[s] for s in slots) <= capacity:
            bucket = prefix << (max_depth - depth)
            buckets += [(slot, bucket) for slot in slots]
            continue
        bit = max_depth - depth - 1
        for half in (0, 1):
            if part := [s for s in slots if (s >> bit) & 1 == half]:
                todo.append((depth + 1, prefix * 2 + half, part))
    return buckets


def exact_duplicates(spark: SparkSession, docs: DataFrame, capacity: int = 256,
                     max_depth: int = 18, hash_bits: int = 64) -> DataFrame:
    """One row per document: which copy of its text stays.

    Texts are equal when identical without the characters space, tab, line feed,
    vertical tab, form feed and carriage return.  The row with the most characters
    stays, then the smallest ``doc_id``.  A NULL text counts as empty, and empty
    texts are copies of each other.  Rows that repeat a ``doc_id`` with the same
    text count as copies and share its decision.  Other columns are ignored; an
    empty table gives an empty result.

    Returns doc_id, keep_id, group_size, kept, text_sha256, and bucket, which is NULL for
    texts whose hash occurs once.  ``hash_bits`` shortens the hash, which only lengthens the
    chains.  The directory has at most 2 ** ``max_depth`` slots; beyond that, buckets grow.
    """
    cut = 64 - hash_bits
    keyed = docs.select(
        "doc_id", F.char_length(text_or_empty()).alias("points"),
        F.regexp_replace(text_or_empty(), WHITE_SPACE, "").alias("content"),
    ).withColumn("hash", F.shiftleft(F.shiftrightunsigned(F.xxhash64("content"), cut), cut))
    index = stored(spark, keyed.select("hash", "doc_id", F.sha2("content", 256).alias("text_sha256")),
                   "hash-index")

    slot = F.shiftrightunsigned("hash", 64 - max_depth).cast("int")
    chains = stored(spark, index.groupBy("hash").agg(F.count("*").alias("entries")).filter("entries > 1").select(
        "hash", slot.alias("slot")), "hash-chains")
    sizes = {r[0]: r[1] for r in chains.groupBy("slot").count().collect()}
    directory = spark.createDataFrame(split_directory(sizes, capacity, max_depth), "slot int, bucket int")
    shared = stored(spark, chains.join(F.broadcast(directory), "slot").select("hash", "bucket"), "hash-buckets")

    best = F.max(F.struct("points", (-F.col("doc_id")).alias("id"))).alias("best")
    chained = keyed.join(broadcast_if_small(shared, 16), "hash")
    # Copies of a frequent text are folded in several tasks, so that its owner gets a few rows.
    folded = chained.groupBy("bucket", "hash", "content", F.pmod(F.xxhash64("doc_id"), F.lit(4)).alias("part")).agg(
        best, F.count("*").alias("n"))
    owned = folded.repartition("bucket").groupBy("bucket", "hash", "content").agg(
        F.max("best").alias("best"), F.sum("n").alias("group_size"))
    decisions = stored(spark, owned.select(
        "bucket", "hash", F.sha2("content", 256).alias("text_sha256"), (-F.col("best.id")).alias("keep_id"),
        "group_size"), "copy-decisions")

    keep = F.coalesce("keep_id", "doc_id")
    return index.join(broadcast_if_small(decisions, 128), ["hash", "text_sha256"], "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (F.col("doc_id") == keep).alias("kept"), "text_sha256", "bucket")


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact copies among all documents: which stay and which go."""
    return exact_duplicates(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))
