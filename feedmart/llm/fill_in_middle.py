"""Fill-in-the-middle examples: a text's middle moves to its end, behind markers.

Texts stay UTF-8 bytes.  An index of the multibyte characters alone, with the bytes
that each adds, converts cuts between code points and bytes; between them a cut moves
by plain arithmetic.  A text in ASCII has an empty index.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKER = re.compile(b"<[PSM]>")
BATCH_BYTES = 8 << 20

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True


class Multibyte:
    """Places of a text's multibyte characters, and how many bytes they add to the characters before."""

    def __init__(self, data: np.ndarray):
        self.at = np.flatnonzero(data >= 0xC0)
        lead = data[self.at]
        self.added = np.cumsum(1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0))
        # The same places counted in code points.
        self.char_at = self.at - np.concatenate(([0], self.added[:-1])) if len(self.at) else self.at

    def chars(self, cuts: np.ndarray) -> np.ndarray:
        """Code points before each byte offset that lies between characters."""
        return cuts - self._added(np.searchsorted(self.at, cuts))

    def bytes(self, cuts: np.ndarray) -> np.ndarray:
        """Bytes before each cut counted in code points."""
        return cuts + self._added(np.searchsorted(self.char_at, cuts))

    def _added(self, before: np.ndarray) -> np.ndarray:
        return np.where(before > 0, self.added[before - 1], 0) if len(self.at) else 0


def word_ends(data: np.ndarray) -> np.ndarray:
    """Byte offsets after each word with the white space before it; white space at the end is a unit of its own."""
    white = WHITE[data]
    ends = np.flatnonzero(~white[:-1] & white[1:]) + 1
    return np.append(ends, len(data)) if len(data) else ends


def example(text: bytes, doc_id: int | None, seed: int, rate: int, suffix_first: int, unit: str) -> tuple:
    """(units, form, code points of the prefix, of the middle, output) of one text."""
    data = np.frombuffer(text, np.uint8)
    index = Multibyte(data) if unit == "characters" else None
    ends = None if index else word_ends(data)
    n = int(index.chars(np.array([len(data)]))[0]) if index else len(ends)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    first, second, chosen, order = (int.from_bytes(digest[i:i + 4]) for i in range(0, 16, 4))
    if not text or chosen % 100 >= rate or MARKER.search(text):
        return n, "plain", None, None, text
    cuts = np.sort([first % (n + 1), second % (n + 1)])
    if index:
        chars, (a, b) = cuts, index.bytes(cuts)
    else:
        a, b = (int(ends[c - 1]) if c else 0 for c in cuts)
        chars = Multibyte(data[:b]).chars(np.array([a, b]))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < suffix_first:
        form, parts = "spm", (SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)
    else:
        form, parts = "psm", (PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)
    return n, form, int(chars[0]), int(chars[1] - chars[0]), b"".join(parts)


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80,
                   unit: str = "words") -> DataFrame:
    """One example per document: (doc_id, n, form, prefix_chars, middle_chars, output).

    ``rate`` percent of the texts are cut in three at two of their ``n`` units, "words" (with the white
    space before them) or "characters".  Of these, ``suffix_first`` percent take the form ``spm``:
    ``<S>``suffix``<P>``prefix``<M>``middle; the others ``psm``: ``<P>``prefix``<S>``suffix``<M>``middle.  All
    choices follow from ``seed`` and doc_id.  Any other text, an empty one and one that holds a marker stay
    ``plain``: the output is the text, the lengths are NULL.  A NULL text counts as empty, a NULL doc_id as
    an empty name.  Each row counts for itself, also when doc_ids repeat.  Other columns are ignored.
    """
    if unit not in ("words", "characters"):
        raise ValueError(f"unknown unit {unit!r}")
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        batch_of = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                rows.append((doc_id, *example(data, doc_id, seed, rate, suffix_first, unit)))
                size += len(data)
                if size > BATCH_BYTES:
                    yield batch_of()
                    rows, size = [], 0
        if rows:
            yield batch_of()

    made = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output binary")
    return made.withColumn("output", F.col("output").cast("string"))


def restored_text(output: Column, form: Column) -> Column:
    """The text that an example was made of."""
    parts = F.split(output, "<[PSM]>")
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(
        form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)


def document_infills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Make an example of every document, and rebuild the documents from the examples."""
    made = fill_in_middle(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
