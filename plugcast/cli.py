"""Command-line interface: `python -m plugcast JOB --input PATH --output PATH`."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from plugcast.forecasting.recursive import HORIZON
from plugcast.models.store import load_model
from plugcast.operators.cleaning import clean_sessions
from plugcast.plans import dashboard, pages, refresh, serving, studies
from plugcast.plans.full_analysis import full_analysis
from plugcast.plans.ingest import (
    ingest_exports,
    ingest_log,
    ingest_portal,
    ingest_wide_log,
)
from plugcast.plans.inputs import CleanedLog, Network
from plugcast.plans.production import RunOptions, train_and_forecast
from plugcast.plans.release import train_and_publish
from plugcast.plans.segmentation import segment_drivers
from plugcast.plans.usage_report import usage_report
from plugcast.runtime import build_session, create_small_dataframe
from plugcast.sources.exports import read_export_folder
from plugcast.sources.portal import read_json_lines, read_json_pages
from plugcast.sources.results import ResultFolder
from plugcast.sources.session_log import FORMATS, read_session_log
from plugcast.streaming.stored_panel import StoredPanel

PREVIEW_ROWS = 10


def _load_session_log(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return read_session_log(spark, arguments.input, arguments.format)


def _load_network(spark: SparkSession, arguments: argparse.Namespace) -> Network:
    return Network(clean_sessions(_load_session_log(spark, arguments)))


def _empty_cluster_catalog(
    spark: SparkSession, arguments: argparse.Namespace
) -> DataFrame:
    if arguments.catalog:
        return spark.read.parquet(arguments.catalog)
    return create_small_dataframe(
        spark, [], "user_cluster long, cluster_label string, description string"
    )


def _empty_forecast_history(
    spark: SparkSession, arguments: argparse.Namespace
) -> DataFrame:
    if arguments.forecasts:
        return spark.read.parquet(arguments.forecasts)
    return create_small_dataframe(spark, [], dashboard.FORECASTS_SCHEMA)


def _build_run_options(arguments: argparse.Namespace) -> RunOptions:
    return RunOptions(
        arguments.test_share,
        arguments.horizon,
        arguments.folds,
        arguments.skip_forecast,
    )


def ingest(
    spark: SparkSession, arguments: argparse.Namespace, results: ResultFolder
) -> DataFrame:
    """Clean raw sessions, write them to a Parquet table and report rejected records."""
    if arguments.keep_further:
        return ingest_wide_log(
            read_session_log(
                spark, arguments.input, arguments.format, keep_further=True
            ),
            results,
        )
    if arguments.format == "csv-exports":
        return ingest_exports(read_export_folder(spark, arguments.input), results)
    if read_records := {
        "json-lines": read_json_lines,
        "json-pages": read_json_pages,
    }.get(arguments.format):
        return ingest_portal(read_records(spark, arguments.input), results)
    return ingest_log(_load_session_log(spark, arguments), results)


def merge_panel(
    spark: SparkSession, arguments: argparse.Namespace, results: ResultFolder
) -> DataFrame:
    """Merge incoming sessions into the hourly panel stored in the output folder."""
    panel = StoredPanel(spark, results.path)
    panel.merge(_load_session_log(spark, arguments))
    return panel.read()


def report_usage(
    spark: SparkSession, arguments: argparse.Namespace, results: ResultFolder
) -> DataFrame:
    """Write the exploratory analysis report on network usage."""
    cleaned_log = CleanedLog(_load_session_log(spark, arguments))
    return usage_report(
        cleaned_log,
        Network(cleaned_log.sessions, session_count=cleaned_log.session_count),
        results,
    )


def train(
    spark: SparkSession, arguments: argparse.Namespace, results: ResultFolder
) -> DataFrame:
    """Compare demand models, save the best one and use it to forecast."""
    return train_and_forecast(
        _load_session_log(spark, arguments), results, _build_run_options(arguments)
    ).summary


def publish(
    spark: SparkSession, arguments: argparse.Namespace, results: ResultFolder
) -> DataFrame:
    """Train models, then publish predictions and the forecast for the reports, dashboard and result pages."""
    return train_and_publish(
        _load_session_log(spark, arguments),
        _empty_forecast_history(spark, arguments),
        results,
        _build_run_options(arguments),
    )


def refresh_forecast(
    spark: SparkSession, arguments: argparse.Namespace, results: ResultFolder
) -> DataFrame:
    """Union sessions from all sources, forecast with a saved model and update the served forecast."""
    model = load_model(spark, arguments.model)
    export_files = (
        read_export_folder(spark, arguments.exports) if arguments.exports else None
    )
    portal_records = (
        read_json_lines(spark, arguments.portal) if arguments.portal else None
    )
    session_log = refresh.union_session_sources(
        _load_session_log(spark, arguments), export_files, portal_records, results
    )
    return refresh.refresh_forecast(
        session_log,
        model,
        _empty_forecast_history(spark, arguments),
        results,
        arguments.horizon,
    )


def answer(
    spark: SparkSession, arguments: argparse.Namespace, results: ResultFolder
) -> DataFrame:
    """Serve a Parquet table of JSON requests with a saved model, rejecting invalid requests."""
    return serving.answer_with_saved_model(
        spark.read.parquet(arguments.input), arguments.model, results
    )


def page(
    spark: SparkSession, arguments: argparse.Namespace, results: ResultFolder
) -> DataFrame:
    """Export as JSON the first rows of a result that `publish` wrote to the input folder."""
    page_df = pages.read_page(
        ResultFolder(spark, arguments.input), arguments.page, arguments.limit
    )
    results.write_json(f"{arguments.page}_page", page_df)
    return page_df


def forecast(
    spark: SparkSession, arguments: argparse.Namespace, results: ResultFolder
) -> DataFrame:
    """Forecast from newer sessions with a model saved by `train`."""
    return serving.forecast_with_saved_model(
        _load_network(spark, arguments), arguments.model, results, arguments.horizon
    )


def score(
    spark: SparkSession, arguments: argparse.Namespace, results: ResultFolder
) -> DataFrame:
    """Score a Parquet table of feature rows with a saved model."""
    return serving.score_with_saved_model(
        spark.read.parquet(arguments.input), arguments.model, results
    )


def study_demand(
    spark: SparkSession, arguments: argparse.Namespace, results: ResultFolder
) -> DataFrame:
    """Select features and cross-validate the demand models."""
    return studies.demand_study(
        _load_network(spark, arguments), results
    ).comparison.table


def study_energy(
    spark: SparkSession, arguments: argparse.Namespace, results: ResultFolder
) -> DataFrame:
    """Cross-validate the energy models, which take predicted demand as an input."""
    network = _load_network(spark, arguments)
    return studies.energy_study(
        network, studies.best_demand_model(network), results
    ).comparison.table


def segment(
    spark: SparkSession, arguments: argparse.Namespace, results: ResultFolder
) -> DataFrame:
    """Cluster drivers into six segments by charging behavior."""
    return segment_drivers(
        clean_sessions(_load_session_log(spark, arguments)),
        _empty_cluster_catalog(spark, arguments),
        results,
    )


def analyze(
    spark: SparkSession, arguments: argparse.Namespace, results: ResultFolder
) -> DataFrame:
    """Run the usage report, both studies, the segmentation and a one-week forecast."""
    return full_analysis(
        _load_session_log(spark, arguments),
        _empty_cluster_catalog(spark, arguments),
        results,
    )


OPTIONS = {
    "--input": {"required": True, "help": "file, folder or glob pattern to read"},
    "--output": {"required": True, "help": "folder for the results"},
    "--format": {
        "choices": FORMATS,
        "default": "parquet",
        "help": "how the sessions are delivered",
    },
    "--keep-further": {
        "action": "store_true",
        "help": "keep further columns, and tell sessions apart by them",
    },
    "--test-share": {
        "type": float,
        "default": RunOptions.test_share,
        "help": "share of the hours to hold out",
    },
    "--folds": {
        "type": int,
        "default": RunOptions.fold_cap,
        "help": "most cross-validation folds",
    },
    "--horizon": {"type": int, "default": HORIZON, "help": "hours to forecast"},
    "--skip-forecast": {"action": "store_true", "help": "fit and save only"},
    "--model": {"required": True, "help": "folder of a saved model"},
    "--forecasts": {"help": "Parquet table of the earlier forecast runs"},
    "--exports": {"help": "folder of operators' CSV files"},
    "--portal": {"help": "portal records, one JSON object per line"},
    "--page": {"required": True, "choices": pages.PAGES, "help": "the result to read"},
    "--limit": {"type": int, "help": "rows on the page"},
    "--catalog": {"help": "Parquet table that names the segments"},
}
JOBS = {
    ingest: ("--format", "--keep-further"),
    merge_panel: ("--format",),
    report_usage: ("--format",),
    train: ("--format", "--test-share", "--folds", "--horizon", "--skip-forecast"),
    forecast: ("--format", "--model", "--horizon"),
    publish: ("--format", "--test-share", "--folds", "--horizon", "--forecasts"),
    refresh_forecast: (
        "--format",
        "--model",
        "--horizon",
        "--forecasts",
        "--exports",
        "--portal",
    ),
    score: ("--model",),
    answer: ("--model",),
    page: ("--page", "--limit"),
    study_demand: ("--format",),
    study_energy: ("--format",),
    segment: ("--format", "--catalog"),
    analyze: ("--format", "--catalog"),
}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="plugcast", description="Charging-session analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job, options in JOBS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job, skip_forecast=False)
        for option in ("--input", "--output", *options):
            subparser.add_argument(option, **OPTIONS[option])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    arguments = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("plugcast").setLevel(logging.INFO)
    spark = build_session()
    result_df = arguments.job(spark, arguments, ResultFolder(spark, arguments.output))
    result_df.show(PREVIEW_ROWS, truncate=60)
