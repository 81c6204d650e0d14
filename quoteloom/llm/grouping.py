"""Groups of linked items, found without listing all pairs of a bucket.

Both parts run as Spark joins and aggregations; nothing is collected, and only
linked pairs and pairs with a bucket's pivot are ever written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.session import stage


def components(links: DataFrame) -> DataFrame:
    """``key``, ``root`` for every item of ``links`` (``a``, ``b``: long): linked items share a root.

    Each pass maps every item to the least of itself and its neighbours and
    carries the links over to what is left, until no link joins two items. The
    passes' maps are then applied in turn. With hashes as items the number of
    passes grows with the logarithm of the number of items.
    """
    maps = []
    while True:
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        maps.append(stage(ends.groupBy(F.col("a").alias("key")).agg(F.min("b").alias("low"))
                          .select("key", F.least("key", "low").alias("root")), "components", cache=False))
        to_a, to_b = (maps[-1].select(F.col("key").alias(x), F.col("root").alias(f"root_{x}")) for x in "ab")
        links = stage(links.join(to_a, "a").join(to_b, "b").where("root_a != root_b")
                      .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b"))
                      .distinct(), "links", cache=False)
        if links.isEmpty():
            break
    out = maps.pop()
    for lower in reversed(maps):
        above = out.select(F.col("key").alias("root"), F.col("root").alias("top"))
        out = lower.join(above, "root", "left").select("key", F.coalesce("top", "root").alias("root"))
    return out


def link_groups(buckets: DataFrame, sets_of: Callable[[DataFrame], DataFrame], threshold: float) -> DataFrame:
    """``key``, ``root`` of every item that is linked to another one.

    Items that share a bucket are linked if the Jaccard similarity of their sets
    is ``threshold`` or more. ``buckets``: ``bucket``, ``key`` (long), each pair
    once. ``sets_of`` takes a table of keys and returns their sets (``key``,
    ``members``: array of distinct long).

    First every bucket's members are compared with its pivot, the item that meets
    most others over all buckets: it tends to be the text that the others were
    made from. Buckets that are one group then need no more comparing. In the
    others, items outside the bucket's largest group are compared with all items
    of other groups. That happens inside the join, which only returns linked pairs.
    """
    many = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = stage(buckets.join(many, "bucket"), "buckets", cache=False)
    met = stage(shared.groupBy("key").agg(F.sum("n").alias("met")), "met", cache=False)
    sets = stage(sets_of(met.select("key")), "sets", cache=False).withColumn("size", F.size("members"))
    pivots = shared.join(met, "key").groupBy("bucket").agg(F.max_by("key", F.struct("met", "key")).alias("pivot"))
    others = stage(shared.join(pivots, "bucket").where("key != pivot").select("bucket", "key", "pivot"),
                   "others", cache=False)

    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select(*(F.col(c).alias(f"{c}_{name}") for c in table.columns))

    # sizes that differ too much settle a pair without its members
    common = F.size(F.array_intersect("members_a", "members_b"))
    alike = (F.least("size_a", "size_b") >= threshold * F.greatest("size_a", "size_b")) & (
        common >= threshold * (F.col("size_a") + F.col("size_b") - common))
    pairs = others.select(F.col("pivot").alias("key_a"), F.col("key").alias("key_b")).distinct()
    links = (pairs.join(side(sets, "b"), "key_b").join(side(sets, "a"), "key_a").where(alike)
             .select(F.col("key_a").alias("a"), F.col("key_b").alias("b")))
    groups = components(stage(links, "links", cache=False))

    placed = stage(others.join(groups, "key", "left").select("bucket", "key", F.coalesce("root", "key").alias("root")),
                   "placed", cache=False)
    mixed = (placed.groupBy("bucket", "root").agg(F.count("*").alias("n"))
             .groupBy("bucket").agg(F.count("*").alias("roots"), F.max_by("root", F.struct("n", "root")).alias("largest"))
             .where("roots > 1").select("bucket", "largest"))
    left = stage(placed.join(mixed, "bucket").withColumn("apart", F.expr("root != largest")).drop("largest"),
                 "mixed-buckets", cache=False)
    if left.isEmpty():
        return groups
    full = left.join(sets, "key")
    # two items outside the largest group meet twice, so one of the times is left out
    more = (side(full.where("apart"), "a").join(side(full, "b"), (F.col("bucket_a") == F.col("bucket_b"))
                                                & F.expr("root_a != root_b and (not apart_b or key_a < key_b)") & alike)
            .select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct())
    more = stage(more, "more-links", cache=False)
    if more.isEmpty():
        return groups
    return components(stage(more.unionByName(groups.where("key != root").select(
        F.col("root").alias("a"), F.col("key").alias("b"))), "links", cache=False))
