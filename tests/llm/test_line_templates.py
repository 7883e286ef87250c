import random
from collections import Counter

import pytest

from plugcast.llm.line_templates import drop_recurring_lines
from tests.llm.samples import make_corpus, random_text, collect_sorted_rows


def clean_texts(spark, texts: list[str], **options) -> list[str]:
    return [
        row["text"]
        for row in collect_sorted_rows(
            drop_recurring_lines(make_corpus(spark, texts), **options)
        )
    ]


def test_removes_template_lines_and_keeps_lines_sharing_only_a_prefix(spark):
    def make_lines(n: int) -> dict[str, bool]:
        return {
            "Accept all cookies": False,
            random_text(n, 12): True,
            f"Page {n} of 99": False,
            "": True,
            f"This post was written by {random_text(n, 1)} and filed under {random_text(n + 50, 1)}": False,
            f"This post was {random_text(n + 100, 7)}": True,
            f"{n} {n + 1} {n + 2}": True,
            "  ": True,
        }

    expected = [
        "\n".join(line for line, is_kept in make_lines(n).items() if is_kept)
        for n in range(8)
    ]
    assert clean_texts(spark, ["\n".join(make_lines(n)) for n in range(8)]) == expected


def test_field_with_frequent_values_is_treated_as_variable(spark):
    authors = ["ann"] * 5 + ["bob"] * 5 + ["cyd"] * 5 + ["dee"]
    texts = [
        f"{random_text(n, 9)}\nThis post was written by {author}"
        for n, author in enumerate(authors)
    ]
    assert clean_texts(spark, texts) == [random_text(n, 9) for n in range(len(authors))]


def test_duplicate_documents_and_repeats_within_document_count_once(spark):
    texts = [f"{random_text(0, 9)}\n{random_text(1, 9)}"] * 20 + [
        "the same refrain\n" * 20
    ]
    assert clean_texts(spark, texts) == texts


def test_max_share_preserves_near_duplicate_body_but_removes_footer(spark):
    footer = "Accept all cookies"
    body = "\n".join(random_text(n, 15) for n in range(3))
    pages = [random_text(n, 20) for n in range(10, 15)]
    near_duplicates = [f"{body}\n{random_text(n, 3)}" for n in range(20, 28)]
    texts = [f"{text}\n{footer}" for text in pages + near_duplicates]
    assert clean_texts(spark, [*texts, None, ""], max_share=0.5) == [
        *pages,
        *near_duplicates,
        None,
        "",
    ]
    assert clean_texts(spark, texts) == pages + [
        random_text(n, 3) for n in range(20, 28)
    ]


def test_duplicate_rows_do_not_inflate_recurring_line_share(spark):
    pages = [random_text(n, 6) for n in range(5)]
    docs = make_corpus(
        spark, [f"{page}\nAccept all cookies" for page in pages] * 4, [*range(5)] * 4
    )
    assert {
        row["text"]
        for row in collect_sorted_rows(drop_recurring_lines(docs, max_share=0.5))
    } == set(pages)


@pytest.mark.parametrize("min_documents", [2, 6])
def test_full_similarity_matches_exact_line_counting(spark, min_documents):
    rng = random.Random(0)
    line_pool = [random_text(seed, rng.randint(1, 6), "a b") for seed in range(80)]
    texts = ["\n".join(rng.choices(line_pool, k=5)) for _ in range(60)]
    counts = Counter(line for text in set(texts) for line in set(text.split("\n")))
    expected = [
        "\n".join(line for line in text.split("\n") if counts[line] < min_documents)
        for text in texts
    ]
    assert (
        clean_texts(spark, texts, min_documents=min_documents, depth=1, similarity=1.0)
        == expected
    )


def replace_words(line: str, seed: int, *positions: int) -> str:
    """Return `line` with the words at `positions` replaced by a synthetic word."""
    return " ".join(
        f"x{random_text(seed, 1)}" if i in positions else word
        for i, word in enumerate(line.split())
    )


def test_removes_rare_variants_of_frequent_line(spark):
    frequent_line = random_text(0, 20)
    variants = [
        replace_words(frequent_line, 1, 7),
        replace_words(frequent_line, 2, 4, 19),
        replace_words(frequent_line, 3, 5, 9, 12, 15),
    ]
    dissimilar_line = replace_words(frequent_line, 4, 3, 6, 8, 10, 11)
    texts = [
        f"{random_text(n + 1, 9)}\n{line}"
        for n, line in enumerate([*[frequent_line] * 10, *variants, dissimilar_line])
    ]
    assert clean_texts(spark, texts) == [
        *(random_text(n + 1, 9) for n in range(13)),
        texts[-1],
    ]


def test_clusters_variants_of_multiple_templates_in_same_leaf(spark):
    rng = random.Random(0)
    first_template = f"we all say {random_text(0, 37)}"
    second_template = f"we all say {random_text(1, 37)}"
    lines = [replace_words(first_template, n, 3 + n % 37) for n in range(100)]
    lines += [
        replace_words(second_template, n, *rng.sample(range(3, 40), 8))
        for n in range(30)
    ]
    lines += [replace_words(random_text(2, 10), n, 3 + n) for n in range(5)]
    infrequent_lines = [replace_words(random_text(3, 10), n, 3 + n) for n in range(4)]
    unique_lines = [random_text(n + 10, 9) for n in range(len(lines))]
    assert (
        clean_texts(
            spark, [*map("\n".join, zip(unique_lines, lines)), *infrequent_lines]
        )
        == unique_lines + infrequent_lines
    )


def test_infrequent_long_line_is_kept_only_in_first_document(spark):
    duplicated = random_text(100, 51)
    varied = random_text(101, 80)
    short = random_text(102, 50)
    common = random_text(103, 60)
    padded = " " + varied.replace(" ", " \t ") + "\r"
    shared_lines = [
        [duplicated, short],
        [duplicated, short, varied],
        [padded],
        [replace_words(varied, 0, 40)],
        [],
    ]
    retained_lines = [[duplicated, short], [short, varied], [], [], []]
    texts = [
        "\n".join([random_text(n, 9), *lines, common])
        for n, lines in enumerate(shared_lines)
    ]
    expected = [
        "\n".join([random_text(n, 9), *lines]) for n, lines in enumerate(retained_lines)
    ]
    assert clean_texts(spark, [*texts, texts[0]]) == [*expected, expected[0]]
