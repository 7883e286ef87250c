"""Cluster near-duplicate documents and keep one representative per cluster."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    min_by,
    struct,
)

from plugcast.llm.near_duplicates.chosen_path import Forest, find_candidate_groups
from plugcast.llm.near_duplicates.components import connected_components
from plugcast.llm.near_duplicates.confirming import verify_candidate_links
from plugcast.llm.near_duplicates.crowds import prune_large_groups
from plugcast.llm.near_duplicates.shingles import shingle_set, minhash_sketch
from plugcast.runtime import lookup_table, stored


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose `shingle_words`-word shingle sets have Jaccard similarity >= `threshold`.

    `recall` is the target probability of finding a pair exactly at the threshold. `leaf_size` and `block_size`
    limit how many signatures and shingle sets a task compares at once; neither causes candidates to be dropped.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9998
    leaf_size: int = 256
    block_size: int = 512

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("Expected 0 < threshold <= 1 and 0 < recall < 1")
        if min(self.shingle_words, self.leaf_size, self.block_size) < 1:
            raise ValueError("shingle_words, leaf_size and block_size must be positive")


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the minimum id in the document's connected component, and `kept` is true for that id.
    Ids must be integers. Every link is verified against the full shingle sets, and the threshold is inclusive.
    Documents with identical sets are deduplicated first, so exact duplicates add no search cost.

    Null text or text without words has no shingles and no links. A row with a null id has no links, gets a null
    component, and is kept. Duplicate rows get identical results; different texts with the same id share their links.
    Extra columns are dropped, and empty input produces empty output.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    shingle_size = similarity.shingle_words
    raw_sketches = texts.select(
        "doc_id", minhash_sketch(col("text"), shingle_size).alias("sketch")
    ).select("doc_id", "sketch.*")
    sketches = stored(raw_sketches, "sketches")
    is_linkable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    unique_sketches = stored(
        sketches.where(is_linkable)
        .groupBy("digest", "signature")
        .agg(F.min("doc_id").alias("doc_id")),
        "originals",
    )

    forest = Forest.for_recall(similarity.threshold, similarity.recall)
    groups = stored(
        find_candidate_groups(
            unique_sketches.drop("digest"), forest, similarity.leaf_size
        ),
        "candidates",
    )
    memberships = groups.withColumn("doc_id", explode(array("anchor", "doc_id")))
    anchors_by_doc = memberships.groupBy("doc_id").agg(
        collect_set("anchor").alias("anchors")
    )
    candidates = texts.join(anchors_by_doc.hint("shuffle_hash"), "doc_id")
    shingle_sets = stored(
        candidates.select(
            "doc_id",
            "anchors",
            shingle_set(col("text"), shingle_size).alias("shingles"),
        ),
        "sets",
    )
    threshold = Fraction(similarity.threshold).limit_denominator()
    groups = prune_large_groups(groups, shingle_sets, threshold, similarity.block_size)
    edges = verify_candidate_links(
        groups, shingle_sets, threshold, similarity.block_size
    )

    labels = unique_sketches.join(
        connected_components(edges), col("doc_id") == col("high"), "left"
    ).select("digest", coalesce("low", "doc_id").alias("component_id"))
    linkable_docs = (
        sketches.where(is_linkable)
        .join(labels, "digest")
        .select("doc_id", "n_shingles", "component_id")
    )
    unlinkable_docs = sketches.where(~is_linkable).select(
        "doc_id", "n_shingles", col("doc_id").alias("component_id")
    )
    return linkable_docs.unionByName(unlinkable_docs).withColumn(
        "kept", col("doc_id").eqNullSafe(col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of `docs` that `near_duplicate_groups` marks as kept, preserving all columns.

    If several rows share a kept id, only the one whose text sorts first is retained. Rows with a null id are all kept.
    """
    grouped_by_id = (
        near_duplicate_groups(docs, similarity)
        .where("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    id_stats = grouped_by_id.agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    affected_ids = lookup_table(
        id_stats.where("NOT kept OR rows > 1").select("doc_id", "kept")
    )
    unaffected_docs = docs.join(affected_ids.select("doc_id"), "doc_id", "left_anti")
    duplicate_id_docs = docs.join(
        affected_ids.where("kept").select("doc_id"), "doc_id", "left_semi"
    )
    deduplicated_docs = (
        duplicate_id_docs.groupBy("doc_id")
        .agg(min_by(struct("*"), struct("text")).alias("row"))
        .select("row.*")
    )
    return unaffected_docs.unionByName(deduplicated_docs)
