"""Queries that run the corpus operators with production settings, given a SparkSession and a data directory."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    exists,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from plugcast.llm.credentials import DETECTORS, STRONG_DETECTORS, scan_credentials
from plugcast.llm.decontamination import flag_contamination
from plugcast.llm.language import identify_language, learn_references
from plugcast.llm.licenses import scan_licenses
from plugcast.llm.line_templates import drop_recurring_lines
from plugcast.llm.near_duplicates.groups import SimilarityConfig, near_duplicate_groups
from plugcast.llm.packing import pack_chunks
from plugcast.llm.pseudonyms import pseudonymize
from plugcast.llm.quality import apply_quality_rules
from plugcast.llm.tokenizing import tokenize_and_chunk, tokenizer_path
from plugcast.sources.tables import read_table

DOCUMENTS, BENCHMARK = "documents", "benchmark"
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
# Spark redacts config values from its logs when the key contains "secret".
SECRET_CONFIG_KEY = "spark.plugcast.pseudonyms.secret"
DEMO_KEY = "a public key for trial runs"


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, with their maximum coverage and their spans."""
    scanned_df = scan_licenses(read_table(spark, data_dir, DOCUMENTS))
    return scanned_df.select(
        "doc_id",
        size("licenses").cast("long").alias("n_matches"),
        concat_ws(",", sort_array(array_distinct("licenses.license_id"))).alias(
            "license_ids"
        ),
        coalesce(array_max("licenses.coverage"), lit(0.0)).alias("coverage"),
        _format_spans(col("licenses"), "license_id").alias("spans"),
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines, those whose template recurs across documents, from each text."""
    cleaned_df = drop_recurring_lines(read_table(spark, data_dir, DOCUMENTS))
    return cleaned_df.select("doc_id", "text", "n_lines", "n_dropped_lines")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using three-word shingles and a similarity threshold of 0.85."""
    return near_duplicate_groups(
        read_table(spark, data_dir, DOCUMENTS),
        SimilarityConfig(shingle_words=3, threshold=0.85),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence id and offset of every document chunk after packing into 2048-token sequences."""
    return packing_manifest(read_table(spark, data_dir, DOCUMENTS))


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each text using the key in `spark.plugcast.pseudonyms.secret`."""
    key = spark.conf.get(SECRET_CONFIG_KEY, DEMO_KEY)
    if key == DEMO_KEY:
        logging.getLogger(__name__).warning(
            "%s is not set, so anyone can reverse these pseudonyms", SECRET_CONFIG_KEY
        )
    pseudonymized_df = pseudonymize(
        read_table(spark, data_dir, DOCUMENTS), key.encode()
    )
    return pseudonymized_df.select(
        "doc_id",
        "text",
        size("spans").cast("long").alias("n_replaced"),
        _format_spans(col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document, verbatim or with different numbers, names and units."""
    flagged_df = flag_contamination(
        read_table(spark, data_dir, DOCUMENTS), read_table(spark, data_dir, BENCHMARK)
    )
    return flagged_df.select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_items"),
        concat_ws(",", col("leaks.item_id").cast("array<string>")).alias("item_ids"),
        coalesce(array_max("leaks.coverage"), lit(0.0)).alias("coverage"),
        exists("leaks", lambda leak: leak["changed_slots"] > 0).alias(
            "reparameterized"
        ),
    )


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of strong credential matches, plus all spans including linked weak ones.

    A strong match is reported in full, so the span of an assignment starts at its keyword.
    """
    scanned_df = scan_credentials(read_table(spark, data_dir, DOCUMENTS))
    kinds = lit([detector.kind for detector in DETECTORS])

    def to_output_span(span: Column) -> Column:
        start = (
            when(span["weak"], span["start"])
            .otherwise(span["match_start"])
            .alias("start")
        )
        detector_index = array_position(kinds, span["kind"]).alias("place")
        return struct(
            start,
            detector_index,
            *(span[name].alias(name) for name in ("end", "kind", "weak")),
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scanned_df.withColumn(
        "spans", sort_array(transform("spans", to_output_span))
    ).select(
        "doc_id",
        *(count_spans(detector.kind) for detector in STRONG_DETECTORS),
        sha2(_format_spans(F.filter("spans", lambda span: ~span["weak"])), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans")).alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 80% of the documents and marking the rest as `held_out`."""
    predictions_df = add_predicted_language(read_table(spark, data_dir, DOCUMENTS))
    return predictions_df.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts, whether it passes the quality filter, and the rules it violates."""
    evaluated_df = apply_quality_rules(read_table(spark, data_dir, DOCUMENTS))
    count_columns = (
        f"counts.{name}"
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    )
    broken_rules = concat_ws(",", "broken_rules").alias("broken_rules")
    return evaluated_df.select(
        "doc_id", *count_columns, "base_failed", "kept", broken_rules
    )


def add_predicted_language(docs: DataFrame) -> DataFrame:
    """Add `lang_pred` and `score`, training on the labeled documents that are not held out."""
    return identify_language(docs, learn_references(docs.where(~_is_held_out())))


def build_checksummed_chunks(docs: DataFrame) -> DataFrame:
    """Tokenize `docs` into chunks that fit a sequence, with their `token_ids` and an `ids_crc32` checksum."""
    chunks = tokenize_and_chunk(docs, tokenizer_path(TOKENIZER_FILE), SEQUENCE_TOKENS)
    return chunks.withColumn("ids_crc32", crc32("token_ids"))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack the chunks of `docs`, keeping only a checksum of the token ids to avoid shuffling them."""
    return pack_chunks(
        build_checksummed_chunks(docs).drop("token_ids"), SEQUENCE_TOKENS
    )


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))


def _format_spans(spans: Column, label_field: str = "kind") -> Column:
    """Format spans as a comma-separated string of label:start:end entries."""
    return concat_ws(
        ",",
        transform(
            spans,
            lambda span: concat_ws(":", span[label_field], span["start"], span["end"]),
        ),
    )
