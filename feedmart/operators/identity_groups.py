"""Groups of device ids that belong together through shared identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root

IDENTIFIERS = ["value_md5_14", "value_md5_15", "pid"]


def shared_identifier_links(mapping: DataFrame) -> DataFrame:
    """(a, b) in both directions: each id, and the smallest id that shares one of its identifiers.

    An identifier of n ids makes n links and not one for each pair.  NULL and '' link nothing.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")) for c in IDENTIFIERS]))
    held = mapping.select("id", values.alias("v")).select("id", "v.kind", "v.value").where("value <> ''")
    smallest = held.groupBy("kind", "value").agg(F.min("id").alias("a"))
    links = held.join(smallest, ["kind", "value"]).where("id <> a").select("a", F.col("id").alias("b")).distinct()
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def identity_groups(mapping: DataFrame) -> DataFrame:
    """(id, group_id, group_size) for each id of ``mapping`` except '', linked directly or through others.

    Each id takes the smallest group of its neighbours, then that group's own group, until nothing changes: the
    second step lets chains shrink by more than one link at a time.
    """
    checkpoint_root(mapping.sparkSession)
    mapping = mapping.where("id <> ''")
    links = shared_identifier_links(mapping).checkpoint()
    groups = links.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("group_id")).checkpoint()
    changed = groups.count()
    while changed:
        near = links.join(groups.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(
            F.min("group_id").alias("near"))
        nearer = groups.join(near, "id").select("id", F.col("group_id").alias("old"), F.least("group_id", "near").alias("next"))
        further = groups.select(F.col("id").alias("next"), F.col("group_id").alias("further"))
        stepped = nearer.join(further, "next").select(
            "id", F.least("next", "further").alias("group_id"), (F.col("old") != F.least("next", "further")).alias("changed"))
        stepped = stepped.checkpoint()
        changed = stepped.where("changed").count()
        groups = stepped.drop("changed")
    out = mapping.select("id").distinct().join(groups, "id", "left").select("id", F.coalesce("group_id", "id").alias("group_id"))
    return out.join(out.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")), "group_id").select(
        "id", "group_id", "group_size")
