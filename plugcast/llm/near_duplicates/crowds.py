"""Prune large candidate groups in linear time without losing any links.

A large group usually consists of copies of one text, each with different edits. The number of shingles exclusive to
a member measures how far it has diverged and gives an upper bound on its similarity to any other member, so outliers
can be pruned with no false negatives. The least divergent member is similar to nearly all the others, which makes it
the best anchor.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, min_by, struct

from plugcast.runtime import stored


def prune_large_groups(
    groups: DataFrame, shingle_sets: DataFrame, threshold: Fraction, size_cutoff: int
) -> DataFrame:
    """Re-anchor groups larger than `size_cutoff` on a central member and drop members that cannot reach `threshold`.

    Smaller groups are unchanged. `shingle_sets` has each member's `doc_id`, `shingles` and the `anchors` of its groups.
    """
    large_groups = stored(
        groups.groupBy("anchor")
        .count()
        .where(col("count") > size_cutoff)
        .drop("count"),
        "crowds",
    )
    if large_groups.isEmpty():
        return groups
    member_shingles = shingle_sets.withColumn("anchor", explode("anchors")).join(
        large_groups, "anchor"
    )
    members = stored(_add_exclusive_shingle_counts(member_shingles), "crowd-members")
    group_stats = members.groupBy("anchor").agg(
        F.min("size").alias("least_size"),
        F.min("own").alias("least_own"),
        min_by("doc_id", struct("own", -col("size"), "doc_id")).alias("centre"),
    )
    max_intersection = col("size") - col("own")
    min_union = greatest(col("size") + col("least_own"), col("least_size") + col("own"))
    pruned_groups = (
        members.join(stored(group_stats, "crowd-centres"), "anchor")
        .where(
            max_intersection * threshold.denominator >= min_union * threshold.numerator
        )
        .where("centre <> doc_id")
        .select(col("centre").alias("anchor"), "doc_id")
    )
    return (
        groups.join(large_groups, "anchor", "left_anti")
        .unionByName(pruned_groups)
        .distinct()
    )


def _add_exclusive_shingle_counts(members: DataFrame) -> DataFrame:
    """Count each member's total shingles (`size`) and those found in no other member of its group (`own`)."""
    shingle_counts = (
        members.select("anchor", "doc_id", explode("shingles").alias("shingle"))
        .groupBy("anchor", "shingle")
        .agg(count("*").alias("members"), F.min("doc_id").alias("doc_id"))
    )
    exclusive_shingles = shingle_counts.where("members = 1").selectExpr(
        "anchor", "doc_id", "0L AS size", "1L AS own"
    )
    sizes = members.selectExpr(
        "anchor", "doc_id", "bigint(size(shingles)) AS size", "0L AS own"
    )
    return (
        exclusive_shingles.union(sizes)
        .groupBy("anchor", "doc_id")
        .agg(F.max("size").alias("size"), F.sum("own").alias("own"))
    )
