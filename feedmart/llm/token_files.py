"""Token ids of a corpus in compact binary files, in ascending document order.

A file is a header with the code lengths of all ids, then independent blocks.  A
block lists its documents with their numbers of ids, the bit offset of every 64th
id, and the ids in a Huffman code made from the counts of the whole corpus.  Any
block can be decoded alone, and any stretch of it from its nearest checkpoint.
"""

from __future__ import annotations

import math
import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedmart.llm.huffman import Code, code_lengths
from feedmart.llm.storage import stored
from feedmart.session import scratch_path

MAGIC, BLOCK_IDS, FILE_IDS = b"TOKENS1\n", 1 << 16, 12 << 20
HEAD = "<IIIII"  # documents, ids, checkpoints, bytes of the bits, 1 if the first document continues
# Letters, then ASCII signs that the tokenizer always splits from them: all but those of contractions and special tokens.
PLAIN_WORD = re.compile(r"([A-Za-zß-öø-ÿ]+)([!-&(-/:;=?@\[-`{-~]*)")


class WordIds(dict):
    """Ids of words as bytes, for a tokenizer that never joins text across white space.

    Holds the words met lately, in two generations of limited size.
    """

    def __init__(self, file: str, dtype: str, limit: int = 350_000):
        self.tokenizer, self.dtype, self.limit, self.old = Tokenizer.from_file(file), dtype, limit, {}
        # Printable stand-ins for bytes, as byte-level models name them.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        self.names = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
        self.model = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        if (ids := self.old.get(word)) is None:
            text = word.decode()
            if (m := PLAIN_WORD.fullmatch(text)) and (m[2] or not text.islower()):
                ids = self[m[1].lower().encode()] + (self[m[2].encode()] if m[2] else b"")
            elif m:  # a lower-case word needs no normalising or splitting
                ids = self.packed(t.id for t in self.model.tokenize("".join(map(self.names.__getitem__, word))))
            else:
                ids = self.packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(self) >= self.limit:
            self.old = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def packed(self, ids) -> bytes:
        return np.fromiter(ids, self.dtype).tobytes()


@cache
def word_ids(file: str, dtype: str) -> WordIds:
    return WordIds(file, dtype)


def tokenized(docs: DataFrame, tokenizer: str, end_id: int, dtype: str) -> DataFrame:
    """(doc_id, n, ids): each document's ids and the end id, compressed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end = word_ids(tokenizer, dtype), np.array([end_id], dtype).tobytes()
        press, width = zstandard.ZstdCompressor(level=1).compress, np.dtype(dtype).itemsize
        for batch in batches:
            counts, packed = [], []
            for text in batch["text"]:
                words = text.as_buffer().to_pybytes().split() if text.is_valid else ()
                ids = b"".join(map(ids_of.__getitem__, words)) + end
                counts.append(len(ids) // width)
                # Low and high bytes apart compress better.
                packed.append(press(np.frombuffer(ids, np.uint8).reshape(-1, width).T.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(packed, pa.binary())], ["doc_id", "n", "ids"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id bigint, n bigint, ids binary")


def _unpacked(packed: pa.Scalar, dtype: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed.as_buffer()), np.uint8)
    return planes.reshape(np.dtype(dtype).itemsize, -1).T.copy().view(dtype).ravel()


def id_counts(tokens: DataFrame, vocabulary: int, dtype: str) -> np.ndarray:
    """How often each id occurs in the whole corpus; at most one row per id reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids.cache_clear()  # the worker has encoded its texts
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for packed in batch["ids"]:
                total += np.bincount(_unpacked(packed, dtype), minlength=vocabulary)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counts = np.zeros(vocabulary, np.int64)
    for i, n in tokens.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n")).collect():
        counts[i] = n
    return counts


def write_token_files(spark: SparkSession, docs: DataFrame, path: str, tokenizer: str, end_id: int = 1,
                      max_bits: int = 18) -> None:
    """Encode every document with a tokenizer file and write the ids below ``path``.

    The tokenizer must split its input at white space.  A NULL text counts as empty;
    each document ends with ``end_id``, so none is without ids.  Rows that repeat a
    doc_id are written one after the other.  Other columns are ignored.  An empty
    table writes no documents.
    """
    vocabulary = max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1)
    dtype = "<u2" if vocabulary <= 1 << 16 else "<u4"
    tokens = stored(spark, tokenized(docs, tokenizer, end_id, dtype), "tokens")
    lengths = code_lengths(id_counts(tokens, vocabulary, dtype), max_bits)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, block, size, continues = Code(lengths), [], 0, 0
        row = lambda data: pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["value"])
        packed = zlib.compress(lengths.tobytes())
        yield row(MAGIC + struct.pack("<I", len(packed)) + packed)

        def section() -> bytes:
            offsets, bits = code.encode(np.concatenate([ids for _, ids in block]))
            return b"".join((
                struct.pack(HEAD, len(block), size, len(offsets), len(bits), continues),
                np.array([doc for doc, _ in block], "<i8").tobytes(),
                np.array([len(ids) for _, ids in block], "<u4").tobytes(), offsets.astype("<u4").tobytes(), bits))

        for batch in batches:
            for doc, ids in zip(batch["doc_id"].to_pylist(), batch["ids"]):
                ids = _unpacked(ids, dtype)
                while len(ids):
                    part = ids[:BLOCK_IDS - size]
                    ids = ids[len(part):]
                    block.append((doc, part))
                    size += len(part)
                    if size == BLOCK_IDS:
                        yield row(section())
                        block, size, continues = [], 0, int(len(ids) > 0)
        if block:
            yield row(section())

    total = tokens.agg(F.sum("n")).first()[0] or 0
    ordered = tokens.select("doc_id", "ids").repartitionByRange(
        max(1, math.ceil(total / FILE_IDS)), "doc_id").sortWithinPartitions("doc_id")
    # The text writer puts the bytes down as they are, with a line feed after each section.
    ordered.mapInArrow(encode, "value binary").select(F.col("value").cast("string")).write.text(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """(file, doc_id, start, n_tokens[, ids]) of all documents; ``start`` counts from the start of the file.

    ``ids`` are little-endian unsigned 32-bit integers.  Without them nothing is decoded.
    """
    schema = "file string, doc_id bigint, start bigint, n_tokens bigint" + ", ids binary" * with_ids

    def blocks(data: memoryview) -> Iterator[tuple]:
        size, = struct.unpack_from("<I", data, len(MAGIC))
        at = len(MAGIC) + 4 + size
        code = Code(np.frombuffer(zlib.decompress(data[len(MAGIC) + 4:at]), np.uint8)) if with_ids else None
        at += 1
        while at < len(data):
            docs, n, checkpoints, length, continues = struct.unpack_from(HEAD, data, at)
            at += struct.calcsize(HEAD)
            names, counts = np.frombuffer(data, "<i8", docs, at), np.frombuffer(data, "<u4", docs, at + 8 * docs)
            at += 12 * docs
            offsets = np.frombuffer(data, "<u4", checkpoints, at)
            at += 4 * checkpoints
            ids = code.decode(offsets, bytes(data[at:at + length]), n) if with_ids else None
            at += length + 1
            ends = np.cumsum(counts, dtype=np.int64)
            for i, (name, end, count) in enumerate(zip(names.tolist(), ends.tolist(), counts.tolist())):
                yield name, count, ids[end - count:end] if with_ids else None, bool(continues and i == 0)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows, start, held = [], 0, 0
                for name, count, ids, continues in blocks(memoryview(content.as_buffer())):
                    if continues:
                        rows[-1][2] += count
                        rows[-1][3].append(ids)
                    else:
                        if held > 4 * BLOCK_IDS:
                            yield batch_of(file, rows)
                            rows, held = [], 0
                        rows.append([name, start, count, [ids]])
                    start += count
                    held += count if with_ids else 1
                if rows:
                    yield batch_of(file, rows)

    def batch_of(file: str, rows: list) -> pa.RecordBatch:
        names, starts, counts, ids = zip(*rows)
        columns = [pa.array([file] * len(rows)), *(pa.array(x, pa.int64()) for x in (names, starts, counts))]
        fields = ["file", "doc_id", "start", "n_tokens"]
        if with_ids:
            columns.append(pa.array([b"".join(x.astype("<u4").tobytes() for x in parts) for parts in ids], pa.binary()))
            fields.append("ids")
        return pa.RecordBatch.from_arrays(columns, fields)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInArrow(read, schema)


def file_starts(spark: SparkSession, path: str) -> DataFrame:
    """(file, before): how many ids the files with smaller documents hold; one small row per file."""
    files = read_token_files(spark, path, with_ids=False).groupBy("file").agg(
        F.min("doc_id").alias("first"), F.sum("n_tokens").alias("n")).orderBy("first").collect()
    before = np.cumsum([0, *(f.n for f in files)])
    return spark.createDataFrame([(f.file, int(b)) for f, b in zip(files, before)], "file string, before bigint")


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token files of all documents, then read them back: place, size and checksum of each document."""
    path = scratch_path(spark, "token-files")
    write_token_files(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_files(spark, path).join(F.broadcast(file_starts(spark, path)), "file").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", F.crc32("ids").alias("ids_crc32"))
