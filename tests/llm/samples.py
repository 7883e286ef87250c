"""Helpers for building and querying small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def make_corpus(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame with three partitions. IDs start at 0 unless `ids` is given."""
    texts = list(texts)
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3)


def collect_sorted_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, sorted by `doc_id` ascending with nulls first."""
    return sorted(
        df.toArrow().to_pylist(),
        key=lambda row: (row["doc_id"] is not None, row["doc_id"]),
    )


def random_text(
    seed: int,
    num_words: int,
    syllables: str = "ba be bo da de di ka ko la li ma mu na no ra ri sa su ta to",
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def query_documents(sql: str, docs: DataFrame) -> pa.Table:
    connection = duckdb.connect()
    connection.register("documents", docs.toArrow())
    return pa.table(connection.sql(sql))
