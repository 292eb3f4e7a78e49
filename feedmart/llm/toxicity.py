"""Toxicity scores of restored text.

Words that look disguised (digits or signs for letters, letters apart, letters
repeated) are first restored under a letter model of the whole corpus.  The score
then rests on how many different restored words begin like, or are, words that mark
toxic documents.  Both the marks and the score's curve are learnt from labelled rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from feedmart.llm.deobfuscation import LetterModel, Restorer, letter_model
from feedmart.llm.storage import releasing, stored

# Neighbouring pieces of up to three signs, which may be parts of one word.
PIECES = re.compile(r"(?<!\S)\S{1,3}[.,;:!?]*(?:\s+\S{1,3}[.,;:!?]*)+(?!\S)")
# Punctuation that never stands for a letter.
EDGES = ".,;:?\"')[]*#%&"
LETTER = re.compile(r"[^\W\d_]")
DISGUISE = re.compile(r"[\W\d_]|(.)\1\1")
LONG_RUN = re.compile(r"(.)\1{3,}")
STARTS = range(3, 8)


@dataclass
class ToxicityModel:
    """Marks of toxic words, the letter model, and the curve from marked words to a score."""

    marks: frozenset[str]
    letters: LetterModel
    slope: float = 0.0
    offset: float = 0.0

    @property
    def fitted(self) -> bool:
        """Whether marked words were found to tell toxic documents from clean ones."""
        return self.slope > 0

    def score(self, marked: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.offset + self.slope * np.log1p(marked))))


def features(word: str) -> list[str]:
    """The word itself, marked as whole, and its beginnings."""
    return ["=" + word, *(word[:n] for n in STARTS if n < len(word))]


class Words(dict):
    """Restored form of words, and of runs of short pieces, met lately."""

    def __init__(self, letters: LetterModel):
        self.restore = Restorer(letters.log_probability)
        self.common = letters.short_words

    def __missing__(self, word: str) -> str:
        plain = word if " " in word else word.strip(EDGES)
        if DISGUISE.search(plain) and LETTER.search(plain):
            plain = self.restore(LONG_RUN.sub(r"\1\1\1", plain))
        if len(self) >= 200_000:
            self.clear()
        self[word] = plain
        return plain

    def joined(self, run: re.Match) -> str:
        """A run of short pieces, with those that make up one word put together.

        Between two common words the space stays, unless both are single letters, as in a word spelt out.
        """
        parts, before = [], ""
        for piece in run[0].split():
            word = piece.rstrip(".,;:!?")
            word = word if word in self.common else ""
            if not parts or before and word and len(before) + len(word) > 2:
                parts.append(piece)
            else:
                parts[-1] += " " + piece
            before = word
        return " ".join([self[part] if " " in part else part for part in parts])

    def of(self, text: str) -> set[str]:
        """The different restored words of a text."""
        return set(map(self.__getitem__, set(PIECES.sub(self.joined, text.lower()).split())))


def learn(spark: SparkSession, docs: DataFrame, labels: DataFrame, max_labelled: int = 8000) -> ToxicityModel:
    """Fit on at most ``max_labelled`` rows of ``labels`` (doc_id, toxic), chosen by a hash of their id.

    Three quarters of each kind yield the marks: features of at least five toxic documents and
    one in fifty, that are a hundred times as frequent there.  The rest fit the curve, so that chance
    marks are weighed for what they are.  Without labels of both kinds every score is 0.5.
    """
    letters = letter_model(docs)
    known = labels.filter("toxic IS NOT NULL").select("doc_id", "toxic").join(docs.select("doc_id"), "doc_id", "left_semi")
    by_hash = known.orderBy(F.xxhash64("doc_id"), "doc_id")
    # Two toxic rows at least, however rare they are: one for each part.
    chosen = by_hash.limit(max_labelled).union(by_hash.filter("toxic = 1").limit(2)).distinct()
    place = F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id"))
    chosen = stored(spark, chosen.select("doc_id", "toxic", (place % 4 != 2).alias("first")), "labelled-rows")
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic", "first")
    sample = sample.repartition(16)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen, n = Words(letters), (Counter(), Counter()), [0, 0]
        for batch in batches:
            for row in batch.to_pylist():
                n[row["toxic"]] += 1
                seen[row["toxic"]].update({f for w in words.of(row["text"] or "") for f in features(w)})
        seen[0][""], seen[1][""] = n
        names = list(seen[0] | seen[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(names), *(pa.array([c[f] for f in names], pa.int64()) for c in seen)], ["feature", "clean", "toxic"])

    counts = sample.filter("first").drop("first").mapInArrow(
        count, "feature string, clean bigint, toxic bigint").groupBy("feature").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).filter("toxic >= 5 OR feature = ''").collect()
    clean, toxic = next(((r.clean, r.toxic) for r in counts if not r.feature), (0, 0))
    model = ToxicityModel(frozenset(
        r.feature for r in counts if r.feature and 50 * r.toxic >= toxic
        and r.toxic * clean > 100 * (r.clean + 0.25) * toxic), letters)

    rows = marked_words(sample.filter("NOT first").select("toxic", "text"), model).select("marked", "toxic").collect()
    x, y = (np.array([r[i] for r in rows], float) for i in (0, 1))
    if 0 < y.sum() < len(y):
        x = np.column_stack([np.ones(len(x)), np.log1p(x)])
        w = np.zeros(2)
        for _ in range(50):  # Newton steps, with a weak pull to 0 that keeps separable data finite
            p = 1 / (1 + np.exp(-x @ w))
            w += np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.05 * np.eye(2), x.T @ (y - p) - 0.05 * w)
        model.offset, model.slope = map(float, w)
    return model


def marked_words(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with the column ``marked``: how many different restored words of ``text`` carry a mark."""
    marks, letters = model.marks, model.letters

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words(letters)
        known: dict[str, bool] = {}
        # Whole texts go back to Spark, so they go in small batches.
        for batch in (b.slice(start, 256) for b in batches for start in range(0, b.num_rows, 256)):
            found = []
            for text in batch["text"]:
                n = 0
                for word in words.of(text.as_py() or ""):
                    if (hit := known.get(word)) is None:
                        if len(known) >= 200_000:
                            known.clear()
                        hit = known[word] = not marks.isdisjoint(features(word))
                    n += hit
                found.append(n)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int64())], [*batch.schema.names, "marked"])

    docs = docs.drop("marked")
    return docs.mapInArrow(releasing(run), StructType([*docs.schema, StructField("marked", LongType())]))


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with the column ``toxicity`` from 0 to 1.

    All rows and columns are kept, but input columns named marked or toxicity are
    replaced.  NULL and empty texts hold no marked word and get the lowest score.
    """
    scored = marked_words(docs.drop("toxicity"), model)
    line = F.lit(model.offset) + F.lit(model.slope) * F.log1p("marked")
    return scored.withColumn("toxicity", 1 / (1 + F.exp(-line))).drop("marked")


def held_out():
    """One document in four takes no part in learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents by a model learnt from the labels that aren't held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = learn(spark, docs, spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out()))
    return with_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))
