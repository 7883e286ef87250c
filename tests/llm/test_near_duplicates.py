import random
import re
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from plugcast.llm import queries
from plugcast.llm.near_duplicates.chosen_path import Forest
from plugcast.llm.near_duplicates.components import connected_components
from plugcast.llm.near_duplicates.crowds import prune_large_groups
from plugcast.llm.near_duplicates.groups import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from plugcast.llm.near_duplicates.shingles import shingle_set
from plugcast.runtime import create_small_dataframe
from plugcast.sources.tables import read_table
from tests.llm.samples import make_corpus, random_text, collect_sorted_rows


def brute_force_near_duplicates(
    texts: list[str | None], shingle_size: int, threshold: str
) -> list[dict]:
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size, 0) + 1)
                if words
            }
        )
    labels, min_jaccard = list(range(len(shingle_sets))), Fraction(threshold)
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and labels[i] != labels[j]
            and len(left & right) >= min_jaccard * len(left | right)
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles),
            "component_id": label,
            "kept": label == doc_id,
        }
        for doc_id, (shingles, label) in enumerate(zip(shingle_sets, labels))
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def test_query_matches_brute_force(spark, data_dir):
    texts = [
        row["text"]
        for row in collect_sorted_rows(read_table(spark, data_dir, "documents"))
    ]
    assert collect_sorted_rows(
        queries.near_duplicate_components(spark, data_dir)
    ) == brute_force_near_duplicates(texts, 3, "0.85")


@pytest.mark.parametrize(
    "sizes", [{}, {"leaf_size": 4, "block_size": 8}], ids=["small nodes", "split nodes"]
)
def test_large_groups_chains_and_borderline_pairs_match_brute_force(spark, sizes):
    rng = random.Random(0)
    large_group = [
        apply_random_edits(random_text(0, 150), rng.randint(0, 9), rng)
        for _ in range(90)
    ]
    variants = [apply_random_edits(text, 1, rng) for text in large_group[:30]]
    chain = [
        " ".join(random_text(1, 400).split()[start : start + 100])
        for start in range(0, 150, 7)
    ]
    borderline = [
        " ".join(random_text(seed, 102).split()[:num_words])
        for seed in range(2, 30)
        for num_words in (102, 86 + seed % 2)
    ]
    short_texts = [
        None,
        "",
        " ",
        "One two",
        "one\tTWO",
        "one",
        "É",
        "é",
        "one two three",
        "one two",
    ]
    texts = (
        large_group
        + variants
        + chain
        + borderline
        + short_texts
        + [random_text(99, 40)] * 30
    )
    rng.shuffle(texts)
    result_df = near_duplicate_groups(
        make_corpus(spark, texts), SimilarityConfig(3, 0.85, **sizes)
    )
    assert collect_sorted_rows(result_df) == brute_force_near_duplicates(
        texts, 3, "0.85"
    )


def test_pruning_drops_outliers_and_selects_most_representative_anchor(spark):
    words = dict(enumerate(random_text(0, 150).split()))
    edit_counts = [6, 2, 0, 4, 5, 1, 7, 3]
    texts = [
        " ".join((words | {10 * i + 5: f"own{n}" for i in range(n)}).values())
        for n in edit_counts
    ]
    shingles_df = make_corpus(spark, texts).withColumns(
        {"shingles": shingle_set(col("text"), 3), "anchors": lit([0])}
    )
    groups_df = spark.range(1, len(texts)).selectExpr("0L AS anchor", "id AS doc_id")
    assert sorted(
        prune_large_groups(groups_df, shingles_df, Fraction("0.85"), 3).collect()
    ) == [(2, 1), (2, 3), (2, 5), (2, 7)]


def test_connected_components_collapses_path_graph_to_star(spark):
    path = random.Random(0).sample(range(100), 100)
    edges_df = create_small_dataframe(
        spark, map(sorted, zip(path, path[1:])), "low long, high long"
    )
    assert sorted(connected_components(edges_df).collect()) == [
        (0, high) for high in range(1, 100)
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    text = random_text(0, 100)
    other_text = random_text(1, 100)
    docs = make_corpus(
        spark,
        [text, text, f"{text} more", other_text, None, None, text],
        ids=[3, 3, 4, 5, 6, 7, None],
    )
    assert [
        row["doc_id"]
        for row in collect_sorted_rows(
            drop_near_duplicates(docs.select("text", "doc_id"))
        )
    ] == [None, 3, 5, 6, 7]


def test_higher_recall_uses_more_trees_and_lower_min_agreement():
    low_recall = Forest.for_recall(0.8, 0.9)
    high_recall = Forest.for_recall(0.8, 0.9999)
    assert (
        high_recall.trees > low_recall.trees
        and high_recall.min_agreement < low_recall.min_agreement
    )
    assert Forest.for_recall(1.0, 0.9999).trees == 1
