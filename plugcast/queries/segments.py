"""Queries that profile and cluster the network's drivers and assign them to named segments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from plugcast.columns import SERIES
from plugcast.plans.segmentation import SEGMENTS, search_cluster_counts
from plugcast.queries.tables import SEGMENT_CATALOG, load_sessions
from plugcast.runtime import checkpoint
from plugcast.segments import kmeans, profiles
from plugcast.segments.named import labelled_summary, nearest_segments
from plugcast.segments.profiles import BEHAVIOR, CLUSTER, DRIVER, Points
from plugcast.segments.projection import COORDINATES, principal_coordinates
from plugcast.segments.silhouette import cluster_silhouettes
from plugcast.sources.results import ResultFolder
from plugcast.sources.tables import read_table


def session_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return idle time, mean power and start-time flags for each clean session with a driver ID."""
    return profiles.with_behavior(load_sessions(spark, data_dir)).select(
        DRIVER, *SERIES, "session_start", *BEHAVIOR
    )


def driver_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each driver's charging behavior as eleven features."""
    return profiles.driver_profiles(load_sessions(spark, data_dir))


def cluster_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each driver to one of six behavior clusters, numbered by descending size."""
    assignments = kmeans.cluster_drivers(
        Points.of(driver_profiles(spark, data_dir)), [SEGMENTS]
    )
    return assignments.select(DRIVER, CLUSTER, "center_distance")


def choose_cluster_count(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank cluster counts from two to six by silhouette score and select the best two."""
    scores, _ = search_cluster_counts(
        Points.of(driver_profiles(spark, data_dir)), ResultFolder(spark, output_dir)
    )
    return scores


def driver_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each driver's behavior profile onto the first two principal components."""
    points = Points.of(driver_profiles(spark, data_dir))
    projected = points.rows.withColumns(principal_coordinates(points))
    return projected.select(DRIVER, *COORDINATES).where(lit(points.count >= 2))


def _assign_driver_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest_segments(
        Points.of(driver_profiles(spark, data_dir)),
        read_table(spark, data_dir, SEGMENT_CATALOG),
    )


def assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each driver to the nearest named segment in the catalog."""
    return _assign_driver_segments(spark, data_dir).select(
        DRIVER, CLUSTER, "cluster_label", "center_distance"
    )


def segment_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the size and feature means of each named segment, and flag the largest."""
    catalog = read_table(spark, data_dir, SEGMENT_CATALOG)
    summary = checkpoint(
        labelled_summary(_assign_driver_segments(spark, data_dir), catalog).orderBy(
            CLUSTER
        )
    )
    ResultFolder(spark, output_dir).write_csv(
        "segment_summary", profiles.rounded_habits(summary)
    )
    return summary


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for the named segments, per segment and overall."""
    return cluster_silhouettes(
        _assign_driver_segments(spark, data_dir).withColumn("k", lit(0))
    ).drop("k")
