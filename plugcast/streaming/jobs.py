"""Structured Streaming jobs. Each stores its checkpoint and tables in one directory and resumes from it.

Sessions can arrive weeks late or be duplicated at any time, and must still be counted exactly once, so no job
sets a watermark. State is kept small instead: one hash per session and one row of sums per key. Sums are
partially aggregated before the shuffle, so a busy station or a shared account causes no skew.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from plugcast.columns import PANEL_KEY, SERIES
from plugcast.functions.cells import digest
from plugcast.models.answering import answer_requests
from plugcast.models.terms import Term
from plugcast.operators.cleaning import (
    CLEAN_COLUMNS,
    FINGERPRINT,
    PARSED_COLUMNS,
    fingerprint_sessions,
)
from plugcast.operators.panel import busy_hours
from plugcast.runtime import (
    checkpoint,
    glob_paths,
    set_if_unset,
    create_small_dataframe,
)
from plugcast.segments.profiles import (
    BEHAVIOR,
    DRIVER,
    finite_profiles,
    profile_figures,
    with_behavior,
)
from plugcast.sources.upserts import UpsertTable
from plugcast.streaming.series_state import (
    SUMMARY_SCHEMA,
    build_hourly_summaries,
    merge_summaries,
    compute_series_state,
)

# Deduplication state covers every session ever seen, so keep it on disk with RocksDB.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream, keeping the first row for each value of `key`.

    Streaming `dropDuplicates` shuffles all duplicates of a row to one task. Deduplicating within each
    Arrow batch first prevents a heavily duplicated record from causing skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def clean_session_stream(
    log_df: DataFrame, columns: Sequence[str] = PARSED_COLUMNS
) -> DataFrame:
    """Clean and deduplicate a stream of raw sessions, keeping the first occurrence of each."""
    return deduplicate_stream(
        fingerprint_sessions(log_df).select(*columns, FINGERPRINT), FINGERPRINT
    ).drop(FINGERPRINT)


class StreamJob(ABC):
    """Base class for a streaming job that maintains an output table."""

    def __init__(self, stream_df: DataFrame, job_dir: str):
        self.stream = stream_df
        self.spark = stream_df.sparkSession
        self.folder = str(job_dir)

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return the stream writer with its sink configured."""

    @abstractmethod
    def table(self) -> DataFrame:
        """Return the output table as of the last completed micro-batch."""

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the job, passing any keyword arguments to `DataStreamWriter.trigger`."""
        set_if_unset(self.spark, STATE_STORE_CONFIG)
        writer = self.writer().option("checkpointLocation", f"{self.folder}/progress")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the output table."""
        self.start(availableNow=True).awaitTermination()
        return self.table()


class AppendJob(StreamJob):
    """Appends each row of the stream to a Parquet table exactly once."""

    def writer(self) -> DataStreamWriter:
        return self.stream.writeStream.format("parquet").option(
            "path", f"{self.folder}/table"
        )

    def table(self) -> DataFrame:
        if not glob_paths(self.spark, f"{self.folder}/table"):
            return create_small_dataframe(self.spark, [], self.stream.schema)
        return self.spark.read.schema(self.stream.schema).parquet(
            f"{self.folder}/table"
        )


class UpsertJob(StreamJob):
    """Upserts the rows changed by each micro-batch, leaving all other rows untouched."""

    def __init__(
        self,
        stream_df: DataFrame,
        key: Sequence[str],
        job_dir: str,
        schema: str | None = None,
    ):
        super().__init__(stream_df, job_dir)
        self.stored = UpsertTable(
            self.spark, f"{job_dir}/table", schema or stream_df.schema, key
        )

    def changed_rows(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows to upsert. A streaming aggregation in update mode already emits only those."""
        return batch_df

    def writer(self) -> DataStreamWriter:
        return self.stream.writeStream.outputMode("update").foreachBatch(self._publish)

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self.stored.batches():
            # A batch replayed after a restart must still be fully consumed to rebuild the streaming state.
            batch_df.write.save(format="noop", mode="overwrite")
        else:
            self.stored.write(batch_id, self.changed_rows(batch_df, batch_id))

    def table(self) -> DataFrame:
        return self.stored.read()


class CleanSessionsJob(AppendJob):
    """Cleans raw rows as they arrive and appends each new session once."""

    def __init__(self, log_df: DataFrame, job_dir: str):
        super().__init__(clean_session_stream(log_df, CLEAN_COLUMNS), job_dir)


class ScoringJob(AppendJob):
    """Scores prediction requests and appends one response per request ID, however late a retry arrives."""

    def __init__(self, requests_df: DataFrame, terms: Sequence[Term], job_dir: str):
        super().__init__(
            deduplicate_stream(answer_requests(requests_df, terms), "request_id"),
            job_dir,
        )


class StationHoursJob(UpsertJob):
    """Maintains the six panel metrics for every station-hour with at least one session."""

    def __init__(self, log_df: DataFrame, job_dir: str):
        super().__init__(busy_hours(clean_session_stream(log_df)), PANEL_KEY, job_dir)


class SeriesStateJob(UpsertJob):
    """Maintains each series' latest exponentially weighted and moving averages of demand for scoring."""

    def __init__(self, log_df: DataFrame, job_dir: str):
        super().__init__(clean_session_stream(log_df), SERIES, job_dir, SUMMARY_SCHEMA)

    def changed_rows(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        new_df = checkpoint(build_hourly_summaries(busy_hours(batch_df)))
        return merge_summaries(
            new_df.unionByName(
                self.stored.matching(new_df.select(*SERIES), through=batch_id - 1)
            )
        )

    def table(self) -> DataFrame:
        return compute_series_state(super().table())


class DriverProfilesJob(UpsertJob):
    """Maintains driver profiles with exact distinct counts of stations and locations.

    Each row is unpivoted into three keys: the session, the driver-station pair and the driver-location pair.
    Deduplicating on these keys turns the distinct counts into plain running counts.
    """

    def __init__(self, log_df: DataFrame, job_dir: str):
        dedup_keys = {
            "session": col(FINGERPRINT),
            **{name: digest(DRIVER, name) for name in SERIES},
        }
        sessions_df = with_behavior(fingerprint_sessions(log_df)).withColumns(
            dedup_keys
        )
        unpivoted_df = sessions_df.unpivot(
            [DRIVER, *BEHAVIOR], list(dedup_keys), "about", "fact"
        )
        agg_exprs = profile_figures(
            sessions_where="about = 'session'",
            distinct_count=lambda name: f"count_if(about = '{name}')",
        )
        super().__init__(
            deduplicate_stream(unpivoted_df, "fact").groupBy(DRIVER).agg(*agg_exprs),
            [DRIVER],
            job_dir,
        )

    def table(self) -> DataFrame:
        return finite_profiles(super().table())
