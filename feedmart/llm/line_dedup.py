"""Removal of lines that repeat, exactly or within a few edits, across the documents.

Two lines at most t edits apart share a segment when one of them is split into t + 1
segments: at least one segment is untouched, and the lengths tell where it can lie in
the other line.  Each line therefore contributes the hashes of its own segments and
of the substrings that may equal a segment of a line up to t characters shorter.
Only hashes that different lines share lead to a comparison, with a banded edit distance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.storage import BROADCAST_BYTES, broadcast_if_small, stored

BLOCK = 64


def with_segment_keys(lines: DataFrame, edits: int) -> DataFrame:
    """``lines`` once per hash (key, own) of an own segment, or of a substring that another line's segment may match."""
    places = []
    for shorter in range(edits + 1):
        for i in range(edits + 1):
            # With i edits at most before the segment and the rest after it.
            for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                places.append(f"({shorter}, {i}, {shift})")
    # One row per place keeps the generated code short enough to be compiled.
    each = F.inline(F.expr(f"cast(array({', '.join(places)}) as array<struct<shorter:int,i:int,shift:int>>)"))
    size = F.char_length("line") - F.col("shorter")
    short, longer = F.floor(size / (edits + 1)).cast("int"), size % (edits + 1)
    start = F.col("i") * short + F.greatest(F.lit(0), F.col("i") - (edits + 1) + longer)
    width = short + F.when(F.col("i") >= edits + 1 - longer, 1).otherwise(0)
    return lines.select("*", each).select(
        *lines.columns, F.xxhash64(size, "i", F.substring("line", start + F.col("shift") + 1, width)).alias("key"),
        ((F.col("shorter") == 0) & (F.col("shift") == 0)).alias("own"))


def lines_of(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, line, id) of all lines that aren't blank."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.filter(F.col("line").rlike(r"\S")).withColumn("id", F.xxhash64("line"))


def near_lines(spark: SparkSession, lines: DataFrame, edits: int) -> DataFrame:
    """(id) of the lines that have an earlier, different line within ``edits`` edits.

    Lines of up to 2 * ``edits`` characters take no part: the edits could replace half of them,
    and a line shorter by ``edits`` would not fill its segments.
    """
    long_enough = lines.filter(F.char_length("line") > 2 * edits)
    keyed = with_segment_keys(long_enough, edits)
    shared = keyed.groupBy("key").agg(
        F.min("id").alias("low"), F.max("id").alias("high"), F.max("own").alias("own"))
    shared = stored(spark, shared.filter("own AND low < high").select("key"), "shared-segments")

    members = stored(
        spark,
        keyed.join(broadcast_if_small(shared, 8), "key").groupBy("key", "id", "line", "own").agg(
            F.min(F.struct("doc_id", "line_no")).alias("first")),
        "segment-members")
    # Lines with a common segment meet in packs, so a popular segment makes few rows.
    sizes = members.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("packs"))
    sized = members.join(sizes, "key")
    packs = sized.filter("own").groupBy("key", F.pmod("id", "packs").cast("int").alias("pack")).agg(
        F.collect_list(F.struct("id", "line", "first")).alias("others"))
    meeting = sized.withColumn("pack", F.explode(F.sequence(F.lit(0), F.col("packs") - 1))).join(packs, ["key", "pack"])
    close = F.filter("others", lambda o: (o["id"] != F.col("id")) & (
        F.levenshtein(o["line"], F.col("line"), edits) >= 0))
    pairs = meeting.select("id", "first", F.explode(close).alias("other"))
    later = F.when(F.col("first") > F.col("other.first"), F.col("id")).otherwise(F.col("other.id"))
    return pairs.select(later.alias("id")).distinct()


def without_repeated_lines(spark: SparkSession, docs: DataFrame, edits: int = 2) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and their number in ``removed_lines``.

    A line goes if it equals an earlier one, or if it and an earlier line have more than 2 * ``edits``
    characters and lie within ``edits`` edits; lines come in the order of doc_id and place.  Blank lines
    always stay.  All rows and columns are kept (an input column
    removed_lines is replaced): a document whose lines all go has an empty text, and a NULL text
    stays NULL.  Rows that repeat a doc_id count as one document.
    """
    lines = lines_of(docs)
    repeated = lines.groupBy("id").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("n"))
    near = near_lines(spark, lines, edits).select("id", F.lit(True).alias("near"))
    gone = stored(spark, repeated.filter("n > 1").select("id", "first").join(near, "id", "full"), "repeated-lines")

    place = F.struct("doc_id", "line_no")
    dropped = lines.select("doc_id", "line_no", "id").join(broadcast_if_small(gone, 40), "id").filter(
        F.col("near") | (place != F.col("first"))).groupBy("doc_id").agg(F.collect_set("line_no").alias("dropped"))
    dropped = stored(spark, dropped, "dropped-lines").withColumnRenamed("doc_id", "dropped_from")
    # Whole texts are only shuffled when the line numbers don't fit a broadcast.
    size = dropped.agg(F.sum(F.size("dropped") * 4 + 48)).first()[0] or 0
    dropped = F.broadcast(dropped) if size <= BROADCAST_BYTES else dropped

    docs = docs.drop("removed_lines")
    joined = docs.select(F.struct("*").alias("doc")).join(dropped, F.col("doc.doc_id") == F.col("dropped_from"), "left")
    kept = F.array_join(F.filter(F.split("doc.text", "\n"), lambda _, i: ~F.array_contains("dropped", i)), "\n")
    text = F.when(F.col("dropped").isNull(), F.col("doc.text")).otherwise(kept)
    return joined.select(
        *(text.alias("text") if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns),
        F.coalesce(F.size("dropped"), F.lit(0)).alias("removed_lines"))


def document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the lines that an earlier line repeats."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return without_repeated_lines(spark, docs.select("doc_id", "text"))
