"""Catalog-wide queries for data quality, seismicity patterns and hazard analysis."""

from pyspark.sql import DataFrame, SparkSession

from tremorline.operators import (
    aftershocks,
    catalog,
    clusters,
    event_pairs,
    hazard,
    seismicity,
)
from tremorline.operators.duplicates import describe_merged
from tremorline.plans.upkeep import merge_duplicates
from tremorline.runtime import create_work_folder
from tremorline.sources.tables import load_table


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events whose header and picks are incomplete or inconsistent."""
    return catalog.audit_catalog(load_table(spark, data_dir, "quakes"))


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find earthquakes recorded under more than one event ID."""
    return event_pairs.find_duplicates(load_table(spark, data_dir, "quakes"))


def merge_duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated catalog and return one row per original ID with its merged event."""
    output_path = f"{create_work_folder(spark, 'merged')}/output"
    return describe_merged(
        *merge_duplicates(load_table(spark, data_dir, "quakes"), output_path)
    )


def seismicity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate earthquake count and seismic moment per grid cell at three resolutions."""
    return seismicity.map_activity(_load_epicentres(spark, data_dir))


def smoothed_seismicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel-smoothed map of earthquake density."""
    return seismicity.smooth_density(_load_epicentres(spark, data_dir))


def magnitude_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the magnitude of completeness and Gutenberg-Richter a- and b-values per region."""
    return seismicity.fit_magnitude_frequency(_load_epicentres(spark, data_dir))


def b_value_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's b-value and its bootstrap uncertainty."""
    return seismicity.bootstrap_b_values(_load_epicentres(spark, data_dir))


def seismicity_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grid cells and weeks with event counts well above the trailing 26-week baseline."""
    return seismicity.find_rate_anomalies(_load_epicentres(spark, data_dir))


def fault_orientations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate local fault strike from the principal axis of the epicentres in each grid cell."""
    return seismicity.fit_fault_orientations(_load_epicentres(spark, data_dir))


def fault_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate fault segments by density-based clustering of epicentres."""
    return clusters.cluster_epicentres(_load_epicentres(spark, data_dir))


def decluster_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify events as mainshocks or aftershocks using magnitude-dependent windows."""
    return aftershocks.decluster(load_table(spark, data_dir, "quakes"))


def aftershock_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build aftershock trees that link each triggered event to the root of its sequence."""
    return aftershocks.build_aftershock_trees(load_table(spark, data_dir, "quakes"))


def shaking_hazard_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's 475-year return period ground motion and top contributing event."""
    return hazard.map_hazard(load_table(spark, data_dir, "quakes"))


def _load_epicentres(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.filter_natural_epicentres(load_table(spark, data_dir, "quakes"))
