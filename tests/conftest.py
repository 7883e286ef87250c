import os
from pathlib import Path

import pandas as pd
import pytest

from plugcast.features.catalog import CALENDAR_FEATURES
from plugcast.runtime import build_session
from plugcast.sources.results import ResultFolder
from tests.samples import to_spark


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with DST to expose expressions that do not rely solely on wall-clock time.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Tests run many short queries on small inputs, so favour fast JVM warm-up over JIT optimisation.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture
def results(spark, tmp_path) -> ResultFolder:
    return ResultFolder(spark, str(tmp_path / "results"))


@pytest.fixture(scope="session")
def calendar_at(spark):
    """Return a lookup function from an hour to its calendar feature values, keyed by feature definition."""
    hours_df = to_spark(
        spark,
        pd.DataFrame(
            {"hour_ts": pd.date_range("2021-11-01", "2022-05-01", freq="h", unit="us")}
        ),
    )
    rows = hours_df.selectExpr(
        "hour_ts", *(feature.sql for feature in CALENDAR_FEATURES.values())
    ).collect()
    return {
        hour: dict(zip(CALENDAR_FEATURES.values(), values)) for hour, *values in rows
    }.__getitem__
