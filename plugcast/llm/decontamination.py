"""Benchmark decontamination that also detects questions whose numbers, names or units were changed.

Texts are normalized to templates in which those values are typed placeholders. Sliding windows of template tokens
are hash-joined with the benchmark's, then the values in the matched slots are compared. Uses only built-in Spark
functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    inline,
    isnotnull,
    lit,
    lower,
    max_by,
    posexplode,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from plugcast.llm.documents import document_key, let, window_hashes
from plugcast.llm.stop_words import STOP_WORDS
from plugcast.runtime import checkpoint, collect_at_most, lookup_table

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
TOKEN_PATTERN = r"\p{L}[\p{L}\p{M}]*+|\p{N}++(?:[.,]\p{N}++)*+|[%°\p{Sc}]"
# Four capitalised words in one sentence, with at most three short lowercase words between each pair.
TITLE_CASE_PATTERN = r"\p{Lu}\p{Ll}++(?:[^\p{L}.!?]++(?:\p{Ll}{1,4}+[^\p{L}.!?]++){0,3}+\p{Lu}\p{L}*+){3}"

# Spelled-out numbers.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen"
).split()
# Units of money, length, mass, volume, time, speed, temperature and energy: symbols, then names that take a plural s.
UNIT_SYMBOLS = "$ € £ ¥ % ° mm cm km ft foot feet inch inches mg kg lb lbs oz ml mph kph kw kwh percent".split()
UNIT_NAMES = (
    "dollar cent euro pound millimeter centimeter meter metre kilometer kilometre yard mile gram kilogram ounce ton "
    "milliliter liter litre gallon second minute hour day week month year degree watt volt joule calorie"
).split()
UNITS = [*UNIT_SYMBOLS, *UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES)]


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for deciding whether a document contains a benchmark item.

    Matching windows of `window` tokens must cover at least the fraction `min_coverage` of the item, or at least
    `min_tokens` of its tokens. Slots must also be consistent: slots that share a value in the item must share
    a value in the document. An inconsistent match still counts if the fraction of changed slots is at most
    `max_edited_slots`.
    """

    window: int = 8
    min_coverage: float = 0.5
    min_tokens: int = 13
    max_edited_slots: float = 0.25


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return `doc_id`, `contaminated` and `leaks` (the `find_leaks` results, sorted by item) for each input row.

    Null or empty text is never flagged, and an empty benchmark flags nothing. Duplicate rows and null IDs are
    preserved, other columns are dropped, and empty input returns no rows.
    """
    leaks_df = find_leaks(docs, benchmark, rules)
    sorted_leaks = sort_array(collect_list(struct(*leaks_df.drop("document").columns)))
    doc_leaks_df = leaks_df.groupBy("document").agg(sorted_leaks.alias("leaks"))
    return (
        docs.select("doc_id", document_key())
        .join(doc_leaks_df, "document", "left")
        .select(
            "doc_id",
            isnotnull("leaks").alias("contaminated"),
            coalesce("leaks", array()).alias("leaks"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return the rows of `docs` that `flag_contamination` would not flag, keeping all columns."""
    contaminated_df = lookup_table(
        find_leaks(docs, benchmark, rules).select("document").distinct()
    )
    return docs.join(
        contaminated_df, document_key() == contaminated_df["document"], "left_anti"
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row for each pair of document and `benchmark` item (`item_id`, `text`) that matches under `rules`.

    The columns are `document`, `item_id`, `coverage`, `matched_tokens`, `slots` and `changed_slots`. Punctuation
    is ignored, and a match may be in upper, lower or title case. Items shorter than a window, and windows that are
    mostly placeholders, would cause false positives as templates, so they must match literally; a short item must
    match in full. Items without tokens, including null ones, never match. Duplicate items count once.
    """
    variants_df = lookup_table(_build_case_variants(benchmark))
    index_df = lookup_table(_build_window_index(variants_df, rules))
    width_rows = collect_at_most(
        index_df.where("literal").select("width").distinct(),
        rules.window,
        "widths of windows",
    )
    texts_df = docs.select(document_key(), "text")
    text_variants_df = texts_df.withColumn("text", explode(_spellings(col("text"))))
    windows_df = text_variants_df.select(
        "document",
        _explode_window_hashes(_to_template(_tokenize()), rules).alias(
            "start", "window"
        ),
    )
    hits_df = windows_df.join(index_df.where("NOT literal"), "window")
    if width_rows:
        literal_windows_df = _hash_literal_windows(
            texts_df, [row.width for row in width_rows]
        )
        hits_df = hits_df.unionByName(
            literal_windows_df.join(index_df.where("literal"), ["window", "width"])
        )

    matched_tokens = size("aligned")
    coverage = matched_tokens / size("item_template")
    candidates_df = checkpoint(
        _build_alignments(hits_df)
        .join(variants_df, "reading")
        .where((coverage >= rules.min_coverage) | (matched_tokens >= rules.min_tokens))
        .select(
            "document",
            "item_id",
            coverage.alias("coverage"),
            matched_tokens.alias("matched_tokens"),
            _aligned_placeholders(),
        )
    )
    doc_candidates_df = candidates_df.groupBy("document").agg(
        collect_list(struct(*candidates_df.columns[1:])).alias("found")
    )
    verified_matches = let(
        _tokenize(),
        lambda tokens: transform(
            "found", lambda match: _verify_candidate(match, tokens)
        ),
    )
    best_match = F.max(
        struct("coverage", "consistent", "slots", "changed_slots", "matched_tokens")
    )
    return (
        texts_df.join(
            lookup_table(candidates_df.select("document").distinct()),
            "document",
            "left_semi",
        )
        .join(doc_candidates_df.hint("shuffle_hash"), "document")
        .select("document", inline(verified_matches))
        .groupBy("document", "item_id")
        .agg(best_match.alias("best"))
        .select("document", "item_id", "best.*")
        .where(
            col("consistent")
            | (col("changed_slots") <= rules.max_edited_slots * col("slots"))
        )
        .drop("consistent")
    )


def _spellings(text: Column) -> Column:
    """Return the text, plus a lowercase variant if it has a title-case run, whose words would be mistaken for names."""
    return when(text.rlike(TITLE_CASE_PATTERN), array(text, lower(text))).otherwise(
        array(text)
    )


def _tokenize() -> Column:
    return regexp_extract_all("text", lit(TOKEN_PATTERN), 0)


def _casefold(token: Column) -> Column:
    """Lowercase a token and replace the German sharp s with "ss", since it does not round-trip through uppercase."""
    return replace(lower(token), lit("ß"), lit("ss"))


def _is_placeholder(token: Column) -> Column:
    return token.isin(NUMBER, NAME, UNIT)


def _to_template(tokens: Column) -> Column:
    """Replace numbers, units and names with placeholders, and case-fold all other tokens.

    A name is a capitalised word that is not a stop word.
    """

    def normalize_token(token: Column, folded: Column) -> Column:
        starts_with_digit = (token >= "0") & (token < ":")
        is_name = (
            (token != folded)
            & ~folded.isin(*STOP_WORDS)
            & token.rlike(r"^\p{Lu}\p{Ll}")
        )
        return (
            when(starts_with_digit | folded.isin(NUMBER_WORDS), NUMBER)
            .when(folded.isin(UNITS), UNIT)
            .when(is_name, NAME)
            .otherwise(folded)
        )

    return let(
        tokens,
        lambda bound_tokens: zip_with(
            bound_tokens, transform(bound_tokens, _casefold), normalize_token
        ),
    )


def _explode_window_hashes(template: Column, rules: LeakRules) -> Column:
    return posexplode(window_hashes(template, rules.window))


def _build_case_variants(benchmark: DataFrame) -> DataFrame:
    """Return the original and lowercase variants of each item, keyed by `reading`.

    The lowercase variant is needed because names cannot be detected in all-uppercase or all-lowercase text.
    """
    token_variants = array(_tokenize(), transform(_tokenize(), _casefold))
    return (
        benchmark.where(col("text").isNotNull())
        .select("item_id", explode(token_variants).alias("tokens"))
        .select(
            "item_id",
            _to_template(col("tokens")).alias("item_template"),
            transform("tokens", _casefold).alias("item_values"),
        )
        .distinct()
        .withColumn("reading", xxhash64("item_id", "item_template", "item_values"))
    )


def _build_window_index(variants_df: DataFrame, rules: LeakRules) -> DataFrame:
    """Index every window of every item variant by its hash.

    `literal` windows are hashed by their values instead of their template. A short item forms a single window.
    """
    windows_df = variants_df.select(
        "*",
        _explode_window_hashes(col("item_template"), rules).alias(
            "item_start", "window"
        ),
    )
    placeholder_count = size(
        F.filter(
            F.slice("item_template", col("item_start") + 1, rules.window),
            _is_placeholder,
        )
    )
    full_windows_df = windows_df.withColumns(
        {
            "width": lit(rules.window),
            "literal": 3 * placeholder_count > 2 * rules.window,
        }
    )
    short_items_df = variants_df.where(
        size("item_values").between(1, rules.window - 1)
    ).withColumns(
        {"item_start": lit(0), "width": size("item_values"), "literal": lit(True)}
    )
    values = F.slice("item_values", col("item_start") + 1, col("width"))
    literal_hash = when(
        col("literal"), _hashes_by_width(values, range(1, rules.window + 1))[0]
    )
    return full_windows_df.unionByName(short_items_df, allowMissingColumns=True).select(
        literal_hash.otherwise(col("window")).alias("window"),
        "reading",
        "item_start",
        "width",
        "literal",
    )


def _hash_literal_windows(texts_df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return the `start` and hash of every window of each `width`, without substituting placeholders."""
    tokens_df = texts_df.select(
        "document", transform(_tokenize(), _casefold).alias("values")
    )
    return tokens_df.withColumn("width", explode(lit(list(widths)))).select(
        "document",
        "width",
        posexplode(_hashes_by_width(col("values"), widths)).alias("start", "window"),
    )


def _hashes_by_width(tokens: Column, widths: Sequence[int]) -> Column:
    """Return the window hashes for the row's `width`, which must be one of `widths`."""
    return coalesce(
        *(when(col("width") == width, window_hashes(tokens, width)) for width in widths)
    )


def _build_alignments(hits_df: DataFrame) -> DataFrame:
    """Align item tokens with document tokens for each document and item variant.

    `aligned` pairs each covered item position (`item_place`) with its document position (`place`). Windows with
    the same shift belong to one occurrence of the item. A token covered by several occurrences is assigned to
    the one with the most matching windows, and ties go to the earliest.
    """
    occurrences_df = hits_df.groupBy(
        "document",
        "reading",
        "width",
        (col("start") - col("item_start")).alias("shift"),
    ).agg(collect_set("item_start").alias("starts"))
    covered_positions = array_distinct(
        flatten(
            transform("starts", lambda start: sequence(start, start + col("width") - 1))
        )
    )
    return (
        occurrences_df.select(
            "*",
            size("starts").alias("n"),
            explode(covered_positions).alias("item_place"),
        )
        .groupBy("document", "reading", "item_place")
        .agg(
            (col("item_place") + max_by("shift", struct("n", -col("shift")))).alias(
                "place"
            )
        )
        .groupBy("document", "reading")
        .agg(collect_list(struct("item_place", "place")).alias("aligned"))
    )


def _aligned_placeholders() -> Column:
    """Return the aligned placeholders, each with the item's `value` and its document position (`place`)."""
    slots = F.filter(
        "aligned",
        lambda pair: _is_placeholder(col("item_template")[pair["item_place"]]),
    )
    return transform(
        slots,
        lambda pair: struct(
            col("item_values")[pair["item_place"]].alias("value"),
            pair["place"].alias("place"),
        ),
    ).alias("slots")


def _verify_candidate(match: Column, tokens: Column) -> Column:
    """Compare a candidate's slots with the document's tokens and set `slots`, `changed_slots` and `consistent`."""
    value_pairs = transform(
        match["slots"],
        lambda slot: struct(
            slot["value"].alias("old"), _casefold(tokens[slot["place"]]).alias("new")
        ),
    )
    return let(
        value_pairs,
        lambda pairs: (
            match.withField("slots", size(pairs))
            .withField(
                "changed_slots",
                size(F.filter(pairs, lambda pair: pair["old"] != pair["new"])),
            )
            .withField(
                "consistent",
                size(array_distinct(pairs)) == size(array_distinct(pairs["old"])),
            )
        ),
    )
