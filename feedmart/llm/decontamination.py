"""Benchmark passages inside training documents, found through winnowed fingerprints.

Both sides keep the smallest hash of 5 successive words among each 6 neighbours.  Two
texts that share 10 words in a row therefore share a fingerprint inside them.  Each
shared fingerprint is extended to the 10-word windows around it, which are looked up
among the windows of the benchmark.  Windows are compared by 64-bit hashes.

Items with fewer words are one window each, and every run of so many words in a
document is compared with them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.storage import broadcast_if_small, stored
from feedmart.llm.words import HashTable, factors, mixed, word_hashes

GRAM = 5
ANCHORS = "array<struct<gram:bigint,size:int,start:int,windows:array<bigint>>>"


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` successive words."""
    n = len(words) - size + 1
    if n < 1:
        return np.empty(0, np.uint64)
    total = np.full(n, size, np.uint64)
    for i, factor in enumerate(factors(size)[:size]):
        total += words[i:i + n] * factor
    return mixed(total)


def fingerprints(words: np.ndarray, span: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, hashes of ``gram`` words there) such that each ``span`` words in a row contain one.

    Equal spans contain equal hashes.
    """
    grams = run_hashes(words, gram)
    width, n = span - gram + 1, len(grams) - (span - gram)
    if n < 1:
        return np.empty(0, np.int64), grams[:0]
    smallest = grams[:n].copy()
    for i in range(1, width):
        np.minimum(smallest, grams[i:i + n], out=smallest)
    chosen = np.zeros(len(grams), bool)
    for i in range(width):
        chosen[i:i + n] |= grams[i:i + n] == smallest
    places = np.flatnonzero(chosen)
    return places, grams[places]


def _lists(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def anchored(texts: DataFrame, levels: list[tuple[int, int]], known: HashTable | None = None) -> DataFrame:
    """(row, id, n_words, anchors) of (row, id, text): fingerprints with the windows around them.

    ``levels`` lists (words in a window, words in a fingerprint).  With ``known``, fingerprints that
    it cannot hold are left out.
    """
    def anchors(words: np.ndarray) -> tuple:
        found = []
        for span, gram in levels:
            at, grams = fingerprints(words, span, gram)
            if known:
                held = known.may_hold(grams)
                at, grams = at[held], grams[held]
            if len(at):
                windows = run_hashes(words, span)
                first = np.maximum(at - (span - gram), 0)
                counts = np.minimum(at, len(windows) - 1) - first + 1
                ends = np.cumsum(counts)
                steps = np.arange(ends[-1]) - np.repeat(ends - counts, counts)
                found.append((grams, np.full(len(at), span), first, counts, windows[np.repeat(first, counts) + steps]))
        return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, np.uint64),) * 5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                n_words, found = [], []
                for text in part["text"]:
                    words = word_hashes(text.as_buffer()) if text.is_valid else np.empty(0, np.uint64)
                    n_words.append(len(words))
                    found.append(anchors(words))
                grams, sizes, starts, counts, windows = map(np.concatenate, zip(*found))
                structs = pa.StructArray.from_arrays(
                    [pa.array(grams.view(np.int64)), pa.array(sizes, pa.int32()), pa.array(starts, pa.int32()),
                     _lists(np.append(0, np.cumsum(counts)), pa.array(windows.view(np.int64)))],
                    ["gram", "size", "start", "windows"])
                yield pa.RecordBatch.from_arrays(
                    [part["row"], part["id"], pa.array(n_words, pa.int64()),
                     _lists(np.cumsum([0, *(len(f[0]) for f in found)]), structs)],
                    ["row", "id", "n_words", "anchors"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("row", "id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, f"row bigint, id {kind}, n_words bigint, anchors {ANCHORS}")


def _numbered(texts: DataFrame, name: str) -> DataFrame:
    return texts.select(F.monotonically_increasing_id().alias("row"), F.col(name).alias("id"), "text")


def contaminated_words(spark: SparkSession, docs: DataFrame, items: DataFrame, span: int = 10) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items.

    A window is any ``span`` successive words of an item, or all words of a shorter one.  A document's word
    is hit inside any occurrence of a window.  Returns one row per row of ``docs``: doc_id, n_words, n_hit,
    n_items (items with an occurring window), items_sha256 (of their ids, sorted as text and joined by
    commas), contaminated.  Texts without words, NULL among them, hold no windows.  Items that repeat an id
    count once; those with a NULL id are left out.  Documents that repeat a doc_id count each for itself.
    Other columns are ignored.
    """
    gram = min(GRAM, span)
    items = _numbered(items.filter("item_id IS NOT NULL"), "item_id")
    sizes = stored(spark, anchored(items, []).select("row", "n_words"), "item-sizes")
    short = sorted(r.n_words for r in sizes.filter(F.col("n_words").between(1, span - 1)).select("n_words").distinct().collect())
    levels = [(span, gram), *((n, n) for n in short)]
    found = anchored(items, levels).select("id", "n_words", F.explode("anchors").alias("a")).filter(
        "a.size = least(n_words, {})".format(span))
    passages = stored(spark, found.select("id", "a.gram", "a.windows"), "item-passages")
    grams = stored(spark, passages.select("gram").distinct(), "item-fingerprints")
    windows = stored(spark, passages.select(F.explode("windows").alias("window"), "id").distinct(), "item-windows")

    read = stored(spark, anchored(_numbered(docs, "doc_id"), levels, HashTable(grams)), "document-fingerprints")
    shared = read.select("row", F.explode("anchors").alias("a")).select("row", "a.*").join(
        broadcast_if_small(grams, 8), "gram", "left_semi")
    around = shared.select("row", "size", "start", F.posexplode("windows").alias("step", "window"))
    hits = around.join(broadcast_if_small(windows.select("window").distinct(), 8), "window", "left_semi").groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct((F.col("start") + F.col("step")).alias("from"), "size"))).alias("spans"),
        F.array_sort(F.collect_set("window")).alias("windows"))
    # Adds what each span reaches beyond the ones before it.
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end")),
        lambda done, s: F.struct(
            (done["n"] + F.greatest(F.lit(0), s["from"] + s["size"] - F.greatest(done["end"], s["from"]))).alias("n"),
            F.greatest(done["end"], s["from"] + s["size"]).alias("end")))["n"]
    hits = stored(spark, hits.select("row", covered.alias("n_hit"), "windows", F.sha2(
        F.array_join("windows", ",").cast("binary"), 256).alias("passages")), "document-hits")

    # Documents with the same passages share one list of items.
    lists = hits.groupBy("passages").agg(F.first("windows").alias("windows"))
    named = lists.select("passages", F.explode("windows").alias("window")).join(windows, "window").groupBy("passages").agg(
        F.array_sort(F.collect_set(F.col("id").cast("string"))).alias("ids"))
    named = named.select("passages", F.size("ids").cast("long").alias("n_items"), F.sha2(F.array_join("ids", ","), 256).alias("items_sha256"))
    marked = stored(spark, hits.drop("windows").join(named, "passages").drop("passages"), "document-items")
    return read.select("row", F.col("id").alias("doc_id"), "n_words").join(broadcast_if_small(marked, 96), "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"))


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items and words that stand in each document."""
    return contaminated_words(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"),
                              spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
