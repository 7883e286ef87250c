"""Line deduplication based on log-style templates, using only built-in Spark functions.

Lines are routed through a fixed-depth tree, first by token count and then by leading tokens (He et al., "Drain",
2017). Instead of merging lines sequentially, related lines in a leaf vote on the token at each position. This is
order-independent and does not require a leaf to fit in one task. The consensus becomes the template for every line
that matches it, so a family of variants takes linear time. Any remaining lines fall back to pairwise comparison.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    element_at,
    exists,
    explode,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

from plugcast.llm.documents import WHITESPACE_PATTERN, document_key, let, join_findings
from plugcast.runtime import checkpoint, lookup_table, stored

WILDCARD = "<*>"
# Matches tokens that look like variable fields: email addresses, URLs and anything containing a digit.
VARIABLE_FIELD_PATTERN = r"[0-9@]|://"


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = 5,
    depth: int = 3,
    similarity: float = 0.8,
    max_share: float = 1.0,
    passage_words: int | None = 50,
) -> DataFrame:
    """Remove the lines reported by `find_recurring_lines` from `text`, and add `n_lines` and `n_dropped_lines`.

    All other lines, including blank ones, are preserved verbatim and in order. Null text stays null and has zero
    lines; text containing only recurring lines becomes empty. Duplicate rows, null ids, extra columns and empty
    inputs follow the package conventions.
    """
    recurring_lines = find_recurring_lines(
        docs, min_documents, depth, similarity, max_share, passage_words
    )
    findings = recurring_lines.groupBy("document").agg(
        collect_set("line_number").alias("line_numbers")
    )

    def build_output_struct(finding: Column) -> Column:
        def remove_recurring(lines: Column) -> Column:
            retained_indices = array_except(
                sequence(lit(0), size(lines) - 1), finding["line_numbers"]
            )
            return concat_ws("\n", transform(retained_indices, lambda i: lines[i]))

        text = when(finding.isNull(), col("text")).otherwise(
            let(split("text", "\n"), remove_recurring)
        )
        n_newlines = octet_length("text") - octet_length(replace("text", lit("\n")))
        return struct(
            text.alias("text"),
            when(col("text") != "", n_newlines + 1)
            .otherwise(0)
            .cast("long")
            .alias("n_lines"),
            coalesce(array_size(finding["line_numbers"]), lit(0))
            .cast("long")
            .alias("n_dropped_lines"),
        )

    return join_findings(docs, findings, build_output_struct)


def find_recurring_lines(
    docs: DataFrame,
    min_documents: int = 5,
    depth: int = 3,
    similarity: float = 0.8,
    max_share: float = 1.0,
    passage_words: int | None = 50,
) -> DataFrame:
    """Return `document`, `line_number` (zero-based) and `template_id` for each line matching a recurring template.

    A template is recurring if it appears in at least `min_documents` distinct texts. Exact duplicates of a document
    count once, so duplication alone does not empty them. A template is either a single line or the consensus of
    several. A line matches it if both have the same token count, the same first `depth` tokens, and equal tokens in
    at least a `similarity` fraction of positions. If several recurring templates match, the minimum id is returned.
    Variable fields compare as equal, unless the line contains nothing else. Blank lines have no template.

    A line longer than `passage_words` tokens is recurring once it appears in two distinct texts. If it appears in
    fewer than `min_documents`, it is treated as content and is not reported for the text with the minimum id or for
    that text's exact duplicates. Pass None to disable this rule.

    If `max_share` is below 1, a text is counted only when recurring lines make up at most that fraction of its bytes.
    This keeps near duplicates from being emptied too, while still reporting their lines that recur in other texts.
    """
    if (
        min_documents < 2
        or depth < 1
        or not (0 < similarity <= 1 and 0 < max_share <= 1)
    ):
        raise ValueError(
            "Expected min_documents >= 2, depth >= 1, and similarity and max_share in (0, 1]"
        )
    byte_counts = struct(octet_length("line").alias("line_bytes"), "text_bytes").alias(
        "share"
    )
    n_tokens = octet_length("spaced") - octet_length(replace("spaced", lit(" "))) + 1
    prefix_tokens = transform(
        split(substring_index("spaced", " ", depth), " "), _mask_token
    )
    is_passage = lit(False) if passage_words is None else col("size") > passage_words
    # Wrapping these columns in explode() stops Spark from recomputing them in every filter and join that uses them.
    lines = (
        docs.select(document_key(), octet_length("text").alias("text_bytes"), "text")
        .select(
            "document",
            "text_bytes",
            posexplode(split("text", "\n")).alias("line_number", "line"),
        )
        .select(
            "document",
            "line_number",
            byte_counts,
            explode(array(_normalize_whitespace(col("line")))).alias("spaced"),
        )
        .where(col("spaced") != "")
        .withColumn("size", explode(array(n_tokens)))
        .withColumns(
            {
                "leaf": xxhash64("size", prefix_tokens),
                "min_texts": when(is_passage, 2).otherwise(min_documents),
            }
        )
    )
    # Prune leaves with too few texts to contain a recurring template, which eliminates most lines of prose.
    masked = concat_ws(" ", let(split("spaced", " "), _mask_tokens)).alias("masked")
    candidate_lines = checkpoint(
        lines.join(
            lookup_table(_find_frequent_keys(lines, "leaf").select("leaf")),
            "leaf",
            "left_semi",
        )
        .select("document", "line_number", "share", "leaf", "min_texts", masked)
        .withColumn("shape", xxhash64("leaf", "masked"))
    )
    # Materialize counts before joining them back: Spark only splits a skewed key when both join inputs are plain.
    templates = stored(_templates(candidate_lines, similarity), "line-templates")
    parsed_lines = checkpoint(
        candidate_lines.join(templates, "shape").drop("shape", "leaf", "masked")
    )
    recurring_templates = lookup_table(_find_frequent_keys(parsed_lines, "template_id"))
    if max_share < 1:
        matched_lines = parsed_lines.join(
            recurring_templates, "template_id", "left_semi"
        )
        recurring_templates = lookup_table(
            _find_frequent_keys(
                _filter_by_boilerplate_ratio(matched_lines, max_share), "template_id"
            )
        )
    is_repeat = col("document.text_hash") != col("first_text")
    lines_to_drop = parsed_lines.join(recurring_templates, "template_id").where(
        (col("texts") >= min_documents) | is_repeat
    )
    return lines_to_drop.groupBy("document", "line_number").agg(
        F.min("template_id").alias("template_id")
    )


def _mask_token(token: Column) -> Column:
    return when(token.rlike(VARIABLE_FIELD_PATTERN), WILDCARD).otherwise(token)


def _mask_tokens(tokens: Column) -> Column:
    has_constant = exists(tokens, lambda token: ~token.rlike(VARIABLE_FIELD_PATTERN))
    return when(has_constant, transform(tokens, _mask_token)).otherwise(tokens)


def _normalize_whitespace(line: Column) -> Column:
    """Trim the line and collapse whitespace. Most lines are already normalized and skip the expensive regex."""
    needs_normalizing = reduce(
        or_, (line.contains(whitespace) for whitespace in ("  ", *"\t\v\f\r"))
    )
    return trim(
        when(
            needs_normalizing, regexp_replace(line, WHITESPACE_PATTERN, " ")
        ).otherwise(line)
    )


def _find_frequent_keys(lines: DataFrame, key: str) -> DataFrame:
    """Return each `key` found in at least `min_texts` distinct texts, with its `texts` count and `first_text` hash."""
    counts = lines.groupBy(key, "min_texts").agg(
        count_distinct("document.text_hash").alias("texts"),
        F.min("document")["text_hash"].alias("first_text"),
    )
    return counts.where("texts >= min_texts").drop("min_texts")


def _filter_by_boilerplate_ratio(
    recurring_lines: DataFrame, max_share: float
) -> DataFrame:
    """Filter `recurring_lines` to the texts in which they account for at most `max_share` of the bytes."""
    lines = recurring_lines.select(
        "document.text_hash", "line_number", "share.*"
    ).distinct()
    bytes_per_text = lines.groupBy("text_hash", "text_bytes").agg(
        F.sum("line_bytes").alias("recurring_bytes")
    )
    eligible_texts = bytes_per_text.where(
        col("recurring_bytes") <= max_share * col("text_bytes")
    ).select("text_hash")
    return recurring_lines.join(
        lookup_table(eligible_texts),
        col("document.text_hash") == col("text_hash"),
        "left_semi",
    )


def _templates(candidate_lines: DataFrame, similarity: float) -> DataFrame:
    """Map each distinct masked line (`shape`) to its matching templates (`template_id`), including itself."""
    shapes = checkpoint(
        candidate_lines.groupBy("shape", "leaf", "masked").agg(
            count_distinct("document.text_hash").alias("texts")
        )
    )
    with_probes = shapes.join(_build_prefix_probes(shapes, similarity), "shape")
    shape_probes = stored(
        with_probes.withColumn("fields", _fields()).drop("masked"), "line-probes"
    )
    consensus = _build_consensus_templates(shape_probes)
    consensus_matches = checkpoint(
        _filter_by_similarity(
            _candidates(shape_probes, consensus, "fields"),
            shape_probes,
            consensus,
            similarity,
        )
    )

    recurring_templates = lookup_table(
        _find_frequent_keys(
            candidate_lines.join(consensus_matches, "shape"), "template_id"
        ).select("template_id")
    )
    matched_shapes = consensus_matches.join(recurring_templates, "template_id")
    unmatched_shapes = checkpoint(
        shape_probes.join(matched_shapes.select("shape"), "shape", "left_anti")
    )
    shape_templates = shape_probes.withColumnRenamed("shape", "template_id")
    pairs = _filter_by_similarity(
        _candidates(unmatched_shapes, shape_templates, "probes"),
        shape_probes,
        shape_templates,
        similarity,
    )
    symmetric_pairs = pairs.selectExpr(
        "stack(2, shape, template_id, template_id, shape) AS (shape, template_id)"
    )
    return (
        consensus_matches.union(symmetric_pairs)
        .union(shapes.select("shape", col("shape").alias("template_id")))
        .distinct()
    )


def _fields() -> Column:
    """Hash each token of a masked line together with its leaf and position."""
    return transform(
        split("masked", " "), lambda token, position: xxhash64("leaf", position, token)
    )


def _min_matching_fields(fields_col: str, similarity: float) -> Column:
    return ceil(F.round(size(fields_col) * similarity, 9)).cast("int")


def _build_prefix_probes(shapes: DataFrame, similarity: float) -> DataFrame:
    """Build prefix-filter `probes`: those of a shape's rarest fields that other shapes also have, rarest first.

    The prefix is one field longer than the number of allowed mismatches, so two matching shapes always share a probe.
    Shapes without probes cannot match another shape and are omitted.
    """
    shape_fields = shapes.select("shape", explode(_fields()).alias("field"))
    field_counts = checkpoint(
        shape_fields.groupBy("field")
        .agg(count("*").alias("support"))
        .where("support > 1")
    )
    ranked_fields = sort_array(
        collect_list(struct(coalesce("support", lit(1)).alias("support"), "field"))
    )
    lines = (
        shape_fields.join(field_counts.hint("shuffle_hash"), "field", "left")
        .groupBy("shape")
        .agg(ranked_fields.alias("ranked"))
    )
    prefix = F.slice(
        "ranked", 1, size("ranked") - _min_matching_fields("ranked", similarity) + 1
    )
    probes = F.filter(prefix, lambda entry: entry["support"] > 1)["field"]
    return lines.select("shape", probes.alias("probes")).where(size("probes") > 0)


def _build_consensus_templates(shape_probes: DataFrame) -> DataFrame:
    """Build templates (`template_id`, `fields`) by voting on each position, per leaf and per family within a leaf.

    A family is a set of shapes with the same last probe: the rarest field left after skipping as many fields as are
    allowed to mismatch.
    """
    family_members = shape_probes.select(
        "texts",
        "fields",
        explode(array("leaf", element_at("probes", -1))).alias("family"),
    )
    return checkpoint(
        family_members.select(
            "family", "texts", posexplode("fields").alias("position", "field")
        )
        .groupBy("family", "position", "field")
        .agg(F.sum("texts").alias("votes"), count("*").alias("voters"))
        .groupBy("family", "position")
        .agg(
            F.max(struct("votes", "field"))["field"].alias("field"),
            F.sum("voters").alias("voters"),
        )
        .where("voters > 1")
        .groupBy("family")
        .agg(
            sort_array(collect_list(struct("position", "field")))["field"].alias(
                "fields"
            )
        )
        .select(xxhash64("fields").alias("template_id"), "fields")
        .distinct()
    )


def _candidates(
    shape_probes: DataFrame, templates: DataFrame, index_col: str
) -> DataFrame:
    """Return (`shape`, `template_id`) pairs where the template's `index_col` array contains a probe of the shape."""
    index = templates.select("template_id", explode(index_col).alias("probe"))
    return (
        shape_probes.select("shape", explode("probes").alias("probe"))
        .join(index, "probe")
        .drop("probe")
        .distinct()
    )


def _filter_by_similarity(
    candidates: DataFrame,
    shape_probes: DataFrame,
    templates: DataFrame,
    similarity: float,
) -> DataFrame:
    """Keep the `candidates` whose shape and template match on at least a `similarity` fraction of their fields."""
    return (
        candidates.join(shape_probes.select("shape", "fields"), "shape")
        .join(
            templates.select("template_id", col("fields").alias("wanted")),
            "template_id",
        )
        .where(
            size(array_intersect("fields", "wanted"))
            >= _min_matching_fields("fields", similarity)
        )
        .select("shape", "template_id")
    )
