"""Near-duplicate documents: MinHash signatures, a multi-index Hamming join and exact confirmation.

A signature is 32 MinHash values of 16 bits.  Two signatures that differ in at most
15 values have, by the pigeonhole principle, one of 8 chunks of 4 values with at
most one difference.  Leaving out each value of each chunk in turn gives 32 keys, of
which such a pair shares one.  Documents that share a key are compared by signature,
and close ones on their full shingle sets.

Documents with the same shingle set are folded into one beforehand.  A bucket yields
just enough links to connect its close members, so a large group of near copies makes
one row per member and not one per pair.  The groups that these links form hold every
possible link; inside them the full sets are compared, again passing on only what
connects the members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.components import component_ids
from feedmart.llm.storage import broadcast_if_small, releasing, stored

CHUNKS, WIDTH = 8, 4
VALUES = CHUNKS * WIDTH
MAX_DISTANCE = 2 * CHUNKS - 1
BLOCK = 1024
_RANDOM = np.random.default_rng(7)
_MASKS = _RANDOM.integers(0, 2**63, VALUES, dtype=np.uint64)[:, None]
_FACTORS = (_RANDOM.integers(0, 2**63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1))[:, None]
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of ``words`` words, A-Z in lower case.

    Words are split at ASCII white space.  A shorter text is one run; no words, no runs.
    """
    found = text.lower().split()
    if not found:
        return np.empty(0, np.uint64)
    if len(found) < words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(found), seed=len(found))], np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    n = len(h) - words + 1
    runs = np.zeros(n, np.uint64)
    for i in range(words):
        runs = (runs ^ (runs >> np.uint64(29)) ^ h[i:i + n]) * _MIX[i % 3]
    return np.unique(runs ^ (runs >> np.uint64(32)))


def signature(shingles: np.ndarray) -> bytes:
    """32 MinHash values, 16 bits of each; long sets are hashed in pieces."""
    low = np.full(VALUES, 2**64 - 1, np.uint64)
    for i in range(0, len(shingles), 8192):
        low = np.minimum(low, ((shingles[i:i + 8192] ^ _MASKS) * _FACTORS).min(axis=1))
    return ((low >> np.uint64(20)) & np.uint64(0xFFFF)).astype(np.uint16).tobytes()


def _signed(docs: DataFrame, words: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets, signs = [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_buffer().to_pybytes() if text.is_valid else b"", words)
                sizes.append(len(shingles))
                sets.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                signs.append(signature(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
                 pa.array(signs, pa.binary())], ["doc_id", "n_shingles", "set_id", "signature"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        releasing(sign), "doc_id bigint, n_shingles bigint, set_id binary, signature binary")


def _keyed(signed: DataFrame) -> DataFrame:
    """(key, id): each signature's chunks with one value left out."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch["signature"]).astype(np.int64).reshape(-1, CHUNKS, WIDTH)
            for chunk in range(CHUNKS):
                for out in range(WIDTH):
                    a, b, c = (values[:, chunk, i] for i in range(WIDTH) if i != out)
                    key = ((((chunk * WIDTH + out) << 16 | a) << 16 | b) << 16) | c
                    yield pa.RecordBatch.from_arrays([pa.array(key), batch["id"]], ["key", "id"])

    return signed.mapInArrow(keys, "key bigint, id bigint")


def _matrix(signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint16).reshape(-1, VALUES)


def _in_parts(members: DataFrame, key: str, block: int) -> DataFrame:
    """``members`` with the column ``part``: any two members of a key meet in one of its parts.

    A key with up to ``block`` members is one part.  A larger one is cut into blocks,
    and every two blocks make a part.
    """
    sizes = members.groupBy(key).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    paired = members.join(sizes, key).withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    part = F.least("own", "other").cast("long") * F.col("blocks") + F.greatest("own", "other")
    return paired.withColumn("part", part).drop("blocks", "own", "other")


def _linked(members: DataFrame, key: str, links: Callable[[pa.Table], Iterator[tuple[int, int]]]) -> DataFrame:
    """Distinct (u, v) that ``links`` finds in each part of each key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch, last in _with_last(batches):
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
            keys, part = (table[c].to_numpy() for c in (key, "part"))
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]) | (part[1:] != part[:-1])) + 1), table.num_rows]
            if not last:
                cuts.pop()
            rest = table.slice(cuts[-1])
            found = {link for a, b in zip(cuts, cuts[1:]) if b - a > 1 for link in links(table.slice(a, b - a))}
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["u", "v"])

    return (members.repartition(key, "part").sortWithinPartitions(key, "part")
            .mapInArrow(run, "u bigint, v bigint").distinct())


class _Trees:
    """Union-find over the members of one part."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def join(self, i: int, j: int) -> bool:
        """Whether this joined two trees."""
        i, j = self.root(i), self.root(j)
        self.parent[max(i, j)] = min(i, j)
        return i != j


def close_links(bucket: pa.Table) -> Iterator[tuple[int, int]]:
    """Links that connect all members of a bucket whose signatures are close, one less than members at most."""
    ids, signs = bucket["id"].to_numpy(), _matrix(bucket["signature"])
    trees = _Trees(len(ids))
    for i in range(1, len(ids)):
        for j in np.flatnonzero((signs[:i] != signs[i]).sum(axis=1) <= MAX_DISTANCE).tolist():
            if trees.join(i, j):
                yield int(ids[i]), int(ids[j])


def similar_links(group: pa.Table, percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all members whose full sets are similar, one less than members at most.

    The sets' common elements are counted through an inverted index of the group.
    """
    ids = group["id"].to_numpy()
    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in group["shingles"]]
    sizes = np.array([len(s) for s in sets])
    _, element, df = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(ids)), sizes)
    owners = owner[np.argsort(element, kind="stable")]
    starts, ends = np.cumsum(df) - df, np.cumsum(sizes)
    trees = _Trees(len(ids))
    for i in range(1, len(ids)):
        mine = element[ends[i] - sizes[i]:ends[i]]
        mine = mine[df[mine] > 1]
        lengths = df[mine]
        at = np.repeat(starts[mine] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        both = np.bincount(owners[at], minlength=len(ids))[:i]
        for j in np.flatnonzero(100 * both >= percent * (sizes[:i] + sizes[i] - both)).tolist():
            if trees.join(i, j):
                yield int(ids[i]), int(ids[j])


def _with_last(items: Iterator) -> Iterator[tuple]:
    """Each item, and whether it is the last."""
    held = None
    for item in items:
        if held is not None:
            yield held, False
        held = item
    if held is not None:
        yield held, True


def near_duplicates(spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document with the group of near-duplicates it belongs to.

    Documents are linked when the Jaccard similarity of their sets of ``words``-word
    runs is at least ``percent`` in a hundred; groups are the connected components.
    Texts with fewer words are one run.  A NULL text, or one without words, has an
    empty set and is linked with nothing.  Of each group the smallest doc_id is kept.
    Rows that repeat a doc_id are copies of each other and share its decision.  Other columns
    are ignored; an empty table gives an empty result.

    Returns doc_id, n_shingles, component_id, kept.
    """
    signed = stored(spark, _signed(docs, words), "signatures")
    sets = signed.filter("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("id"), F.first("signature").alias("signature"))
    sets = stored(spark, sets, "distinct-sets")

    keys = _keyed(sets.select("id", "signature"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    members = keys.join(shared, "key").join(sets.select("id", "signature"), "id")
    close = stored(spark, _linked(_in_parts(stored(spark, members, "buckets"), "key", BLOCK), "key", close_links), "close")

    near = component_ids(spark, close)
    near = near.unionByName(near.select(F.col("component_id").alias("id"), "component_id").distinct())
    near = broadcast_if_small(stored(spark, near, "close-groups"), 16)

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(t.as_buffer().to_pybytes(), words).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["component_id"], pa.array(found, pa.binary())], ["id", "component_id", "shingles"])

    texts = docs.filter("text IS NOT NULL").select(
        F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("text"))
    full = stored(spark, texts.join(near, "id").mapInArrow(
        shingles, "id bigint, component_id bigint, shingles binary"), "full-sets")
    links = _linked(_in_parts(full, "component_id", BLOCK), "component_id", lambda group: similar_links(group, percent))
    final = component_ids(spark, stored(spark, links, "links"))

    groups = sets.select("set_id", "id").join(final, "id", "left").select(
        "set_id", F.coalesce("component_id", "id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return signed.join(groups, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near copies among all documents, on runs of four words."""
    return near_duplicates(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"), words=4)
