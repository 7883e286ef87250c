"""Read and write WARC files with Spark's built-in data sources, on any file system Spark supports."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, substring

from plugcast.llm.warc.records import RECORD_END

RECORDS_PER_BATCH = 64

_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*([0-9]{1,10})\s", re.IGNORECASE | re.MULTILINE
)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at `path` into a `record` column, one row per record.

    Files are read in parallel; each is held in memory, still compressed, by a single task. If a file is truncated,
    its last row is a partial or null record, which `derive_records` reports in `problem`.
    """

    def split_into_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for content in (content for batch in batches for content in batch["content"]):
            file = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            records = _iter_records(
                gzip.GzipFile(fileobj=file)
                if file.peek(2).startswith(b"\x1f\x8b")
                else file
            )
            while batch_records := list(islice(records, RECORDS_PER_BATCH)):
                yield pa.record_batch({"record": pa.array(batch_records, pa.binary())})

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("content")
        .mapInArrow(split_into_records, "record binary")
    )


def write_records(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the non-null values of `record` to a new directory, where each part file is a WARC file."""
    without_terminator = substring(
        "record", 1, octet_length("record") - len(RECORD_END)
    )
    lines_df = records.where(col("record").isNotNull()).select(
        without_terminator.cast("string")
    )
    lines_df.write.text(path, compression=compression, lineSep=RECORD_END.decode())


def _iter_records(file: BinaryIO) -> Iterator[bytes | None]:
    header_lines = []
    try:
        for line in file:
            if line.strip():
                header_lines.append(line)
            elif header_lines:
                header, header_lines = b"".join([*header_lines, line]), []
                length_match = _CONTENT_LENGTH.search(header)
                content_length = int(length_match[1]) if length_match else 0
                block = file.read(content_length)
                yield header + block + (
                    RECORD_END if len(block) == content_length else b""
                )
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None
    else:
        if header_lines:
            yield b"".join(header_lines)
