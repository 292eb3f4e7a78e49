"""Ranked lexical search of many queries at once over a term-partitioned index.

The index keeps, for each block of documents, the posting lists of the queries' terms.
Terms are dealt among stages, rare ones first, so that each stage owns an equal share
of all postings.  Queries travel in bundles: for each block a bundle carries a sparse
score for each query and document through the stages.  Each stage adds what its own
terms contribute; the last one picks each query's best documents of the block.  Scores
are integers, so their order of addition doesn't matter.

A common term's postings are split among the blocks, and a bundle's scores are bounded
by the sizes of block and bundle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.llm.storage import BROADCAST_BYTES, stored
from feedmart.llm.words import HashTable, word_hashes

BLOCK_DOCS, BLOCK_POSTINGS, BUNDLE_ITEMS = 4096, 2_000_000, 256
BLOCKS = ("block bigint, n_docs bigint, n_terms bigint, ids array<bigint>, lengths array<bigint>, "
          "lists array<struct<term:bigint,docs:array<int>,tfs:array<int>>>")


def _list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def posting_blocks(docs: DataFrame, known: HashTable) -> DataFrame:
    """The documents in blocks, with the posting lists of all terms that ``known`` may hold.

    A block lists its documents in ascending doc_id order; postings name them by their place in it.
    """
    def block(first: int, found: list) -> pa.RecordBatch:
        found.sort(key=lambda d: (d[0] is not None, d[0]))
        ids, lengths, terms, tfs = zip(*found)
        places = np.repeat(np.arange(len(ids), dtype=np.int32), [len(t) for t in terms])
        terms, tfs = np.concatenate(terms), np.concatenate(tfs).astype(np.int32)
        order = np.argsort(terms, kind="stable")
        names, starts = np.unique(terms[order], return_index=True)
        offsets = pa.array(np.append(starts, len(terms)), pa.int32())
        lists = pa.StructArray.from_arrays(
            [pa.array(names.view(np.int64)), *(pa.ListArray.from_arrays(offsets, pa.array(x[order])) for x in (places, tfs))],
            ["term", "docs", "tfs"])
        return pa.RecordBatch.from_arrays(
            [pa.array([first]), pa.array([sum(n > 0 for n in lengths)]), pa.array([sum(lengths)]),
             *map(_list, (pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()), lists))],
            ["block", "n_docs", "n_terms", "ids", "lengths", "lists"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, postings, first = [], 0, None
        for batch in batches:
            for row, doc_id, text in zip(batch["row"].to_pylist(), batch["doc_id"].to_pylist(), batch["text"]):
                words = word_hashes(text.as_buffer()) if text.is_valid else np.empty(0, np.uint64)
                terms, tfs = np.unique(words[known.may_hold(words)], return_counts=True)
                first = row if first is None else first
                found.append((doc_id, len(words), terms, tfs))
                postings += len(terms)
                if len(found) == BLOCK_DOCS or postings > BLOCK_POSTINGS:
                    yield block(first, found)
                    found, postings, first = [], 0, None
        if found:
            yield block(first, found)

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
                           F.col("text").cast("binary").alias("text"))
    return numbered.mapInArrow(run, BLOCKS)


def item_terms(items: DataFrame) -> DataFrame:
    """(item_id, term) of the different terms of each item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [np.unique(word_hashes(t.as_buffer())) if t.is_valid else np.empty(0, np.uint64) for t in batch["text"]]
            owner = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
            yield pa.RecordBatch.from_arrays(
                [batch["item_id"].take(pa.array(owner)), pa.array(np.concatenate(terms).view(np.int64))], ["item_id", "term"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, f"item_id {kind}, term bigint").distinct()


def contribution(weight: int, tf: np.ndarray, length: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What a term adds to the scores of documents, in 64-bit integers."""
    norm = 100 - 90 + 90 * length * n_docs // n_terms
    return weight * (1_000_000_000 * tf // (1000 * tf + 8 * norm))


def term_stages(spark: SparkSession, lists: DataFrame, n_docs: int, stages: int) -> DataFrame:
    """(term, weight, stage): each stage owns about an equal share of the postings, the first one the rarest terms."""
    counts = stored(spark, lists.groupBy("term").agg(F.sum(F.size("docs")).alias("df")), "term-counts")
    magnitude = F.floor(F.log2("df")).cast("int")
    sizes = dict(counts.groupBy(magnitude.alias("m")).agg(F.sum("df")).collect())
    total, before, owner = sum(sizes.values()), 0, []
    for m in range(max(sizes, default=0) + 1):
        owner.append(F.lit(min(stages - 1, stages * before // max(total, 1))))
        before += sizes.get(m, 0)
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    return counts.select("term", weight.alias("weight"), F.array(*owner)[magnitude].alias("stage"))


def best_documents(spark: SparkSession, docs: DataFrame, items: DataFrame, k: int = 10, stages: int = 4) -> DataFrame:
    """Each item's ``k`` documents with the highest scores above 0: (item_id, rank, doc_id, score).

    Equal scores rank by ascending doc_id (NULL first).  Items without words, NULL ones among them, and
    items that share no word with any document have no rows; items that repeat an id or have none count as one
    item with all their terms.  Documents that repeat a doc_id rank each for itself.  Other columns are ignored.
    """
    terms = stored(spark, item_terms(items), "item-terms")
    blocks = stored(spark, posting_blocks(docs, HashTable(terms.select("term").distinct())), "posting-blocks")
    n_docs, n_terms = (x or 0 for x in blocks.agg(F.sum("n_docs"), F.sum("n_terms")).first())
    lists = blocks.select(F.col("block").alias("listed"), F.explode("lists").alias("l")).select("listed", "l.*")

    bundles = max(1, math.ceil(terms.select("item_id").distinct().count() / BUNDLE_ITEMS))
    named = terms.withColumn("bundle", F.pmod(F.xxhash64("item_id"), F.lit(bundles)).cast("int"))
    members = stored(spark, named.groupBy("bundle", "item_id").agg(F.collect_list("term").alias("terms")).groupBy("bundle").agg(
        F.collect_list(F.struct("item_id", "terms")).alias("members")), "bundles")
    places = members.select("bundle", F.posexplode("members").alias("place", "member")).select(
        "bundle", "place", F.explode("member.terms").alias("term"))
    wanted = stored(
        spark, places.groupBy("bundle", "term").agg(F.collect_list("place").alias("places")).join(
            term_stages(spark, lists, n_docs, stages), "term"), "bundle-terms")
    small = (wanted.agg(F.sum(F.size("places") * 4 + 64)).first()[0] or 0) <= BROADCAST_BYTES

    kind = items.schema["item_id"].dataType.simpleString()
    carried = (f"block bigint, bundle int, items array<{kind}>, ids array<bigint>, lengths array<bigint>, "
               "cells array<int>, scores array<bigint>")

    def added(bundle: pa.Table, postings: pa.Table) -> tuple[dict, np.ndarray]:
        row = {name: bundle[name].combine_chunks().flatten() for name in ("items", "ids", "lengths", "cells", "scores")}
        scores = np.zeros((len(row["items"]), len(row["ids"])), np.int64)
        scores.ravel()[row["cells"].to_numpy()] = row["scores"].to_numpy()
        lengths = row["lengths"].to_numpy()
        for weight, at, docs, tfs in zip(postings["weight"].to_pylist(), *(postings[c] for c in ("places", "docs", "tfs"))):
            docs, tfs = docs.values.to_numpy(), tfs.values.to_numpy().astype(np.int64)
            scores[np.ix_(at.values.to_numpy(), docs)] += contribution(weight, tfs, lengths[docs], n_docs, n_terms)
        return row, scores

    def passed_on(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        _, scores = added(bundle, postings)
        cells = np.flatnonzero(scores)
        table = bundle.drop_columns(["cells", "scores"])
        return table.append_column("cells", _list(pa.array(cells, pa.int32()))).append_column(
            "scores", _list(pa.array(scores.ravel()[cells])))

    def selected(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        row, scores = added(bundle, postings)
        found = []
        for place, line in enumerate(scores):
            docs = np.flatnonzero(line)
            if len(docs) > k:  # all that equal the k-th best stay until ties are broken
                docs = docs[line[docs] >= np.partition(line[docs], -k)[-k]]
            docs = docs[np.argsort(-line[docs], kind="stable")[:k]]
            found.append((np.full(len(docs), place), docs, line[docs]))
        places, docs, best = map(np.concatenate, zip(*found))
        return pa.table({"item_id": row["items"].take(pa.array(places)), "doc_id": row["ids"].take(pa.array(docs)), "score": best})

    bundle_rows = members.select("bundle", F.col("members.item_id").alias("items"))
    state = blocks.select("block", "ids", "lengths", F.explode(F.sequence(F.lit(0), F.lit(bundles - 1))).alias("bundle")).join(
        bundle_rows, "bundle").select("block", "bundle", "items", "ids", "lengths", F.array().cast("array<int>").alias("cells"),
                                      F.array().cast("array<bigint>").alias("scores"))
    for stage in range(stages):
        owned = wanted.filter(F.col("stage") == stage).drop("stage")
        postings = lists.join(F.broadcast(owned) if small else owned, "term").select(
            "listed", "bundle", "weight", "places", "docs", "tfs")
        last = stage == stages - 1
        state = state.groupBy("block", "bundle").cogroup(postings.groupBy("listed", "bundle")).applyInArrow(
            selected if last else passed_on, f"item_id {kind}, doc_id bigint, score bigint" if last else carried)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc("doc_id"))
    return state.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"),
                          spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
