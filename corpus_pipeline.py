"""Preprocess raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages except the last
return only the five columns of the `documents` table. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from plugcast.llm.decontamination import drop_contaminated
from plugcast.llm.documents import WORD_PATTERN
from plugcast.llm.line_templates import drop_recurring_lines
from plugcast.llm.near_duplicates.groups import drop_near_duplicates
from plugcast.llm.packing import pack_chunks
from plugcast.llm.queries import (
    BENCHMARK,
    DOCUMENTS,
    SEQUENCE_TOKENS,
    build_checksummed_chunks,
    add_predicted_language,
)
from plugcast.runtime import stored
from plugcast.sources.tables import read_table

OUTPUT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.5
# Documents with a higher ratio of recurring lines may be near-duplicates, so they are only counted after deduplication.
MAX_BOILERPLATE_RATIO = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose predicted language has a probability of at least 0.5.

    Null texts and texts with no letters are dropped. If there are no labeled documents to train on, all rows are dropped.
    A null `lang` is filled with the prediction. Duplicate rows are kept or dropped together.
    """
    confident_df = add_predicted_language(docs.select(OUTPUT_COLUMNS)).where(
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return confident_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        OUTPUT_COLUMNS
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines, drop documents left empty, and recompute `n_chars` for modified texts.

    Lines that may recur only among near-duplicates are deferred to the next stage, which can keep one intact copy.
    Null and empty texts pass through unchanged. Duplicate rows are counted once and cleaned identically.
    """
    cleaned_df = drop_recurring_lines(
        docs.select(OUTPUT_COLUMNS), max_share=MAX_BOILERPLATE_RATIO, passage_words=None
    )
    return _drop_emptied_documents(cleaned_df)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate group (five-word shingles, similarity 0.8).

    With one document left per group, any lines that still recur are removed regardless of their share of the text.
    Documents that become near-duplicates as a result are deduplicated again.
    Exact duplicates are reduced to one row. Documents with no words or no ID belong to no group and are kept.
    """
    deduplicated_df = drop_near_duplicates(docs.select(OUTPUT_COLUMNS))
    cleaned_df = stored(drop_recurring_lines(deduplicated_df), "cleaned-texts")
    if cleaned_df.where("n_dropped_lines > 0").isEmpty():
        return deduplicated_df
    return drop_near_duplicates(_drop_emptied_documents(cleaned_df))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(
        docs.select(OUTPUT_COLUMNS), read_table(spark, sf_dir, BENCHMARK)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its `token_ids` and its position in a 2048-token sequence.

    These rows are all that `packing.assemble_sequences` needs to build one row per sequence.
    Null and empty texts produce a single end-of-text token. Duplicate rows are packed separately.
    """
    return pack_chunks(build_checksummed_chunks(docs), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def _drop_emptied_documents(cleaned_df: DataFrame) -> DataFrame:
    """Drop documents emptied by `drop_recurring_lines` and recompute `n_chars` for modified texts."""
    is_unchanged = col("n_dropped_lines") == 0
    return (
        cleaned_df.where(is_unchanged | col("text").rlike(WORD_PATTERN))
        .withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
        )
        .select(OUTPUT_COLUMNS)
    )
