"""Queries on the catalog's travel times and their residuals."""

from pyspark.sql import DataFrame, SparkSession

from tremorline.operators import event_pairs, residuals, tomography
from tremorline.sources.tables import load_catalog, load_table


def pick_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pick's distance and residual from the catalog location and flag outliers."""
    return residuals.flag_outlying_picks(*load_catalog(spark, data_dir, spread=True))


def residual_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate residual quantiles per station and phase, for setting outlier thresholds."""
    return residuals.sketch_residual_quantiles(*load_catalog(spark, data_dir))


def pick_quality_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported uncertainty with observed timing error per phase and quality code."""
    return residuals.calibrate_pick_quality(*load_catalog(spark, data_dir, spread=True))


def station_clock_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's monthly median residual and flag months with clock drift."""
    return residuals.find_clock_drift(*load_catalog(spark, data_dir))


def travel_time_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate observed P and S travel times by distance."""
    return residuals.travel_time_curve(*load_catalog(spark, data_dir))


def velocity_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each quake's Vp/Vs ratio and origin time from arrival times alone."""
    return residuals.fit_velocity_ratio(
        load_table(spark, data_dir, "quakes", spread=True)
    )


def velocity_tomography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invert all travel times for a P-wave velocity map."""
    return tomography.invert_for_speed(*load_catalog(spark, data_dir, spread=True))


def differential_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute differential times to each quake's five nearest neighbours at common stations."""
    return event_pairs.differential_times(load_table(spark, data_dir, "quakes"))
