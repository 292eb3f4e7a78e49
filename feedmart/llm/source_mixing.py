"""Mixing sources: temperature-scaled weights, realised as budgeted passes over permuted blocks.

The weight of a source is its share of all tokens to a power between 0 and 1.  The
power is bisected until the mix is as even as asked, or until no source is repeated
more often than allowed.  Each source's documents lie in blocks of random members;
whole passes, then whole blocks in random order, then part of one block fill its budget.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.llm.storage import broadcast_if_small, stored, text_or_empty

HALVINGS = 4  # settled by one job


def mixing_power(totals: DataFrame, budget_share: float, evenness: float, max_passes: float) -> float:
    """The largest power whose weights have ``evenness`` times the highest entropy.

    It is raised, up to 1, while the rarest source would be read more than ``max_passes``
    times.  ``totals`` has each source's ``share``.
    """
    n, rarest = totals.agg(F.count("*"), F.min("share")).first()
    if n < 2:
        return 1.0
    low, high, parts = 0.0, 1.0, 2**HALVINGS

    def fits(power: float, total: float, logs: float) -> bool:
        entropy = math.log(total) - power * logs / total
        passes = budget_share * rarest ** (power - 1) / total
        return entropy >= evenness * math.log(n) - 1e-12 or passes > max_passes

    for _ in range(5):
        powers = [low + (high - low) * i / parts for i in range(1, parts + 1)]
        weights = [F.pow("share", F.lit(p)) for p in powers]
        sums = totals.agg(*(F.sum(w) for w in weights), *(F.sum(w * F.log("share")) for w in weights)).first()
        good = [p for i, p in enumerate(powers) if fits(p, sums[i], sums[parts + i])]
        low, high = (good[-1], min(high, good[-1] + (high - low) / parts)) if good else (low, powers[0])
        if low >= high:
            break
    return low


def mixed_sources(spark: SparkSession, docs: DataFrame, budget_share: float = 1.0, evenness: float = 0.95,
                  max_passes: float = 4.0, block_tokens: int = 200_000, seed: int = 11) -> DataFrame:
    """One row per drawn document and pass: doc_id, source, tokens, weight, pass, block, draw.

    The mix has ``budget_share`` times the tokens of ``docs``; a token is a word, and an
    empty or NULL text counts as one.  Every source gets its budget to within a document.  A NULL
    source is the source ''.  Sorting a pass by block and draw gives its random order.
    Rows that repeat a doc_id are drawn each.  Other columns are ignored; an empty table gives an empty mix.
    """
    words = F.greatest(F.lit(1), F.regexp_count(text_or_empty(), F.lit(r"\S+"))).cast("long")
    sized = stored(spark, docs.select("doc_id", text_or_empty("source").alias("source"), words.alias("tokens")), "sized")
    all_tokens = sized.agg(F.sum("tokens")).first()[0] or 1
    totals = stored(spark, sized.groupBy("source").agg(F.sum("tokens").alias("total")).withColumn(
        "share", F.col("total") / all_tokens), "source-totals")
    power = mixing_power(totals, budget_share, evenness, max_passes)
    norm = totals.agg(F.sum(F.pow("share", F.lit(power)))).first()[0] or 1.0

    weight = F.pow("share", F.lit(power)) / norm
    budget = F.round(weight * (budget_share * all_tokens)).cast("long")
    plan = totals.select(
        "source", weight.alias("weight"), F.floor(budget / F.col("total")).cast("int").alias("passes"),
        (budget % F.col("total")).alias("rest"),
        F.least(F.lit(4096), F.ceil(F.col("total") / block_tokens)).cast("int").alias("blocks"))
    plan = broadcast_if_small(stored(spark, plan, "source-plan"), 128)

    in_blocks = sized.join(plan, "source").withColumn(
        "block", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("blocks")).cast("int"))
    order = Window.partitionBy("source").orderBy(F.xxhash64("block", F.lit(seed)), "block")
    blocks = in_blocks.groupBy("source", "block").agg(F.sum("tokens").alias("block_total")).withColumn(
        "before", F.sum("block_total").over(order) - F.col("block_total"))
    rows = in_blocks.join(broadcast_if_small(stored(spark, blocks, "source-blocks"), 64), ["source", "block"])

    # Only the block in which a budget ends is looked at row by row.
    left = F.col("rest") - F.col("before")
    whole, cut = left >= F.col("block_total"), (left > 0) & (left < F.col("block_total"))
    within = Window.partitionBy("source", "block").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id").rowsBetween(
        Window.unboundedPreceding, -1)
    uncut = rows.filter(~cut).withColumn("extra", whole.cast("int"))
    partly = rows.filter(cut).withColumn(
        "extra", (F.coalesce(F.sum("tokens").over(within), F.lit(0)) < left).cast("int"))
    drawn = uncut.unionByName(partly).withColumn("times", F.col("passes") + F.col("extra")).filter("times > 0")
    return drawn.select(
        "doc_id", "source", "tokens", "weight", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("pass"), "block",
    ).withColumn("draw", F.xxhash64("doc_id", "pass", F.lit(seed)))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw a training mix from all documents in which sources are nearly even."""
    return mixed_sources(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))
