"""Augment a catalog with perturbed, re-keyed copies, using only row-level transformations."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    explode,
    floor,
    get,
    lit,
    posexplode,
    transform,
    when,
)

from tremorline.functions.batches import make_archive_id
from tremorline.functions.columns import evaluate_once
from tremorline.functions.randomness import DEFAULT_SEED, standard_normal, uniform


@dataclass(frozen=True)
class Perturbation:
    """Settings for perturbing a copy of a source event.

    Attributes:
        drop_pick: Whether to drop one observation per event, chosen uniformly at random.
        noise_s: Standard deviation in seconds of the Gaussian noise on ``Phase`` arrival times.
        seed: Random seed. Draws depend only on this, the copy's id and the pick's source index.
    """

    drop_pick: bool = True
    noise_s: float = 0.25
    seed: int = DEFAULT_SEED


EXACT_COPY = Perturbation(drop_pick=False, noise_s=0.0)


def copy_into_batches(
    events: DataFrame,
    batches: Sequence[int],
    perturbation: Perturbation = Perturbation(),
) -> DataFrame:
    """Create an independently perturbed copy per event and batch. Header counts are unchanged."""
    copies = _assign_batch_ids(events, explode(lit(list(batches))), perturbation)

    def add_noise(pick: Column, index: Column) -> Column:
        draw = standard_normal(perturbation.seed, "arrival noise", "event_id", index)
        noise = when(pick.obs_type == "Phase", perturbation.noise_s * draw).otherwise(
            0.0
        )
        return pick.withField("arrival_time", pick.arrival_time + noise)

    picks = col("observations")
    if perturbation.noise_s:
        picks = transform(picks, add_noise)
    if perturbation.drop_pick:
        picks = F.filter(picks, lambda _, index: index != col("_dropped"))
    return copies.withColumn("observations", picks).select(*events.columns)


def trace_perturbation(
    sources: DataFrame,
    copies: DataFrame,
    batch: int,
    perturbation: Perturbation = Perturbation(),
) -> DataFrame:
    """Return one row per source observation with its ``kept`` flag and arrival time in a batch."""
    copy_times = copies.select(
        "event_id", col("observations.arrival_time").alias("_written")
    )
    fields = (
        col(f"observations.{name}").alias(name) for name in ("station", "arrival_time")
    )
    # Both sides grow with the catalog, so neither may be broadcast, regardless of size estimates.
    picks = (
        _assign_batch_ids(sources, lit(batch), perturbation)
        .select("event_id", "_dropped", arrays_zip(*fields).alias("observations"))
        .join(copy_times.hint("merge"), "event_id")
        .select("event_id", "_dropped", "_written", posexplode("observations"))
    )
    index = col("pos")
    dropped_index = col("_dropped")
    is_kept = ~index.eqNullSafe(dropped_index)
    copy_index = when(index > dropped_index, index - 1).otherwise(index)
    return picks.select(
        "event_id",
        (index + 1).alias("pick_no"),
        "col.station",
        col("col.arrival_time").alias("source_time"),
        is_kept.alias("kept"),
        when(is_kept, get("_written", copy_index)).alias("arrival_time"),
    )


def _assign_batch_ids(
    events: DataFrame, batch: Column, perturbation: Perturbation
) -> DataFrame:
    """Re-key events for a batch and add ``_dropped``, the index of the observation to drop."""
    draw = uniform(perturbation.seed, "dropped pick", "event_id")
    dropped_index = when(
        lit(perturbation.drop_pick), floor(draw * array_size("observations"))
    )
    archive_id = make_archive_id(col("event_id"), col("_batch"))
    copies = events.withColumn("_batch", batch).withColumn("event_id", archive_id)
    return evaluate_once(copies, _dropped=dropped_index)
