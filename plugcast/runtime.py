"""SparkSession setup, checkpointing to shared storage, and concurrent job submission."""

import re
import tempfile
import threading
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

SEED = 42
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8
MAX_BROADCAST_BYTES = 32 << 20

_thread_slots = threading.Semaphore(MAX_CONCURRENT_JOBS - 1)

SESSION_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single feature table generates more classes than the 100 that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession tuned for these jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName("plugcast").config(
        map={**SESSION_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_codegen_method_limit(spark: SparkSession) -> None:
    """Make Spark split codegen stages whose generated method is too large for the JVM to JIT-compile.

    This makes feature tables about twice as fast to compute. A user-configured value is not overridden.
    """
    set_if_unset(spark, {"spark.sql.codegen.hugeMethodLimit": "8000"})


def set_if_unset(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting unless the session already has a value for it."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which all executors can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (
        current_dir and urlparse(configured_dir).path.strip("./") in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="plugcast-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory, so that executor loss cannot change its contents."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as Parquet to the shared directory and read it back.

    Unlike a checkpoint, the result supports column pruning and has accurate size statistics. Iterative jobs need
    the latter: a checkpoint keeps its plan's size estimate, which each later join multiplies until planning stalls.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the measured size of a materialized DataFrame is within the broadcast limit."""
    return (
        df.selectExpr("coalesce(sum(octet_length(to_json(struct(*)))), 0)").first()[0]
        <= MAX_BROADCAST_BYTES
    )


def lookup_table(df: DataFrame, otherwise: str | None = None) -> DataFrame:
    """Checkpoint one side of a join and add a broadcast hint if its measured size is within the limit.

    A larger table gets the join hint `otherwise`, if one is given.
    """
    checkpointed_df = checkpoint(df)
    hint = "broadcast" if can_broadcast(checkpointed_df) else otherwise
    return checkpointed_df.hint(hint) if hint else checkpointed_df


def collect_at_most(df: DataFrame, limit: int, description: str) -> list:
    """Collect a small DataFrame, raising ValueError if it has more than `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}")
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create an ordered, single-partition DataFrame from local rows that Spark can read without Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern, on any file system that Spark can read."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in statuses or []]


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    All calls, including nested ones, share `MAX_CONCURRENT_JOBS` threads. The calling thread also runs
    actions, so a call still makes progress when no other thread is available.
    """
    get_shared_dir(spark)
    pending, futures = deque(actions), []
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        while pending:
            action = pending.popleft()
            if pending and _thread_slots.acquire(blocking=False):
                futures.append(pool.submit(inheritable_thread_target(spark)(action)))
                futures[-1].add_done_callback(lambda _: _thread_slots.release())
            else:
                futures.append(Future())
                futures[-1].set_result(action())
        return [future.result() for future in futures]
