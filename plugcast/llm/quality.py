"""Threshold-based text quality rules, compiled into a single projection of built-in Spark functions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from plugcast.llm.documents import (
    WORD_PATTERN,
    one_based_range,
    let,
    window_hashes,
    add_struct_fields,
    extract_words,
)
from plugcast.llm.stop_words import STOP_WORDS

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on the ratio of the counts `measure` and `per`, or on `measure` alone if `per` is unset.

    A ratio is only checked when its denominator is at least `evidence`.
    """

    name: str
    measure: str
    per: str | None = None
    low: float = float("-inf")
    high: float = float("inf")
    evidence: int = 1

    def is_broken(self, counts: Column) -> Column:
        denominator = counts[self.per] if self.per else lit(1)
        value = try_divide(counts[self.measure], denominator)
        return (denominator >= self.evidence) & ~value.between(self.low, self.high)


DEFAULT_RULES = (
    QualityRule("length", "n_words", high=100_000),
    QualityRule("word_length", "word_chars", "n_words", low=3, high=12),
    QualityRule("symbols", "n_symbols", "n_words", high=0.1),
    QualityRule("words_without_letters", "n_letterless_words", "n_words", high=0.2),
    QualityRule("capitals", "n_capitals", "word_chars", high=0.3),
    QualityRule("stop_words", "n_stop_words", "n_words", low=0.04, evidence=50),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", high=0.3, evidence=4),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", high=0.9, evidence=4),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", "n_lines", high=0.3, evidence=4),
)

# Equivalent DuckDB query for the base counts and the `base_failed` flag.
BASE_COUNTS_SQL = r"""
WITH parsed AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS place,
           unnest(list_transform(range(1, len(words) - 6), lambda i: array_to_string(words[i:i + 7], ' '))) AS phrase
    FROM parsed
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS word FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM parsed LEFT JOIN covered USING (doc_id)
"""


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Evaluate `rules` against each text in a single pass, without a shuffle or Python UDF.

    Adds:
        counts: a struct of all counts that rules can reference.
        base_failed: true if the text has fewer than 20 words, or over 30% of its words are in repeated 8-grams.
        broken_rules: the names of the violated rules, in the order of `rules`.
        kept: true if the text passes the base check and all rules.

    Null text is treated as empty: all counts are 0 and `kept` is false. A value equal to a bound passes the rule.
    Duplicate rows, null ids, extra columns and empty inputs follow the package conventions.
    """

    def evaluate_rules(counts: Column) -> Column:
        too_repetitive = (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
        )
        base_failed = (counts["n_words"] < MIN_WORDS) | too_repetitive
        rule_names = array(
            *(when(rule.is_broken(counts), rule.name) for rule in rules)
        ).cast("array<string>")
        violations = F.filter(rule_names, lambda name: name.isNotNull())
        return struct(
            counts.alias("counts"),
            base_failed.alias("base_failed"),
            violations.alias("broken_rules"),
            (~base_failed & (size(violations) == 0)).alias("kept"),
        )

    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = let(
        extract_words(text),
        lambda words: let(
            lines,
            lambda bound_lines: _compute_text_counts(
                text, words, bound_lines, stop_words
            ),
        ),
    )
    return add_struct_fields(docs, let(counts, evaluate_rules))


def _compute_text_counts(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_letterless_words": size(F.filter(words, lambda word: ~word.rlike(r"\p{L}"))),
        "n_stop_words": size(
            F.filter(words, lambda word: word.isin(_spellings(stop_words)))
        ),
        "n_repeat_words": _count_words_in_repeated_ngrams(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(r"^\s*+[-*•‣◦▪]\s"))
        ),
        "n_ellipsis_lines": size(F.filter(lines, _ends_in_ellipsis)),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _spellings(words: Sequence[str]) -> list[str]:
    return sorted(
        {
            variant
            for word in words
            for variant in (word, word.capitalize(), word.upper())
        }
    )


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    N-grams are compared by their text. Hashes are only a fast path for the common case where all are distinct.
    """
    n_ngrams = greatest(size(words) - REPEAT_WINDOW + 1, lit(0))
    ngrams = transform(
        one_based_range(n_ngrams),
        lambda start: struct(
            concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("words"),
            start.alias("at"),
        ),
    )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                get(sorted_ngrams, i - 1)["words"], get(sorted_ngrams, i + 1)["words"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    all_distinct = size(array_distinct(window_hashes(words, REPEAT_WINDOW))) == n_ngrams
    return when(all_distinct, 0).otherwise(
        let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words)
    )
