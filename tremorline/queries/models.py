"""Queries that train a model, save and reload it, and run inference with the reloaded model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tremorline.learning import blasts, locator, magnitudes, travel_times, zones
from tremorline.learning.models import Model, is_held_out
from tremorline.operators.catalog import filter_natural_epicentres
from tremorline.runtime import checkpointed, create_work_folder
from tremorline.sources.tables import load_catalog, load_table


def travel_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and observed travel times for the picks of held-out events."""
    quakes, stations = load_catalog(spark, data_dir)
    model = _save_and_reload_model(
        spark, travel_times.fit_travel_times(quakes.filter(~is_held_out()), stations)
    )
    return travel_times.predict_travel_times(
        model, quakes.filter(is_held_out()), stations
    )


def learned_locator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate held-out events from their picks alone and compute the error against the catalog."""
    quakes, stations = load_catalog(spark, data_dir, spread=True)
    model = _save_and_reload_model(
        spark, locator.fit_locator(quakes.filter(~is_held_out()), stations)
    )
    held_out = quakes.filter(is_held_out())
    return locator.with_location_error(
        locator.predict_epicentres(model, held_out, stations), held_out
    )


def blast_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each held-out, labelled event is a quarry blast."""
    labelled = load_table(spark, data_dir, "quakes").filter(
        col("event_type").isNotNull()
    )
    model = _save_and_reload_model(
        spark, blasts.fit_blast_classifier(labelled.filter(~is_held_out()))
    )
    scored = blasts.score_blasts(model, labelled.filter(is_held_out()))
    return scored.select("event_id", blasts.is_blast(), "score")


def magnitude_estimator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate magnitudes for held-out events and events with a null magnitude."""
    features = checkpointed(
        magnitudes.summarise_recording(*load_catalog(spark, data_dir))
    )
    model = _save_and_reload_model(
        spark, magnitudes.fit_magnitudes(features.filter(~is_held_out()))
    )
    inference_features = features.filter(is_held_out() | col("magnitude").isNull())
    return magnitudes.estimate_magnitudes(model, inference_features)


def source_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each earthquake to the nearest of 20 fitted source zones."""
    epicentres = filter_natural_epicentres(load_table(spark, data_dir, "quakes"))
    return zones.assign_zones(
        _save_and_reload_model(spark, zones.fit_zones(epicentres)), epicentres
    )


def _save_and_reload_model(spark: SparkSession, model: Model) -> Model:
    path = f"{create_work_folder(spark, 'model')}/model"
    model.save(spark, path)
    return Model.load(spark, path)
