"""Deduplicate earthquakes that were catalogued under multiple ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    min_by,
    posexplode,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
)

from tremorline.functions.columns import all_not_null, length_or_zero
from tremorline.functions.numbers import finite
from tremorline.operators.event_pairs import find_duplicates
from tremorline.operators.graphs import connected_components
from tremorline.operators.joins import join_lookup
from tremorline.operators.network import recording_station_codes
from tremorline.operators.picks import ORIGIN
from tremorline.runtime import checkpointed


def choose_survivors(quakes: DataFrame) -> DataFrame:
    """Return ``event_id, kept_id, group_size`` for each quake in a connected group of duplicates.

    The survivor of a group is the entry with the most observations; ties go to the lowest id.
    """
    roots = connected_components(_build_duplicate_edges(quakes))
    event_roots = roots.select(explode(array("node", "root")).alias("event_id"), "root")
    pick_counts = quakes.select(
        "event_id", length_or_zero("observations.station").alias("n_picks")
    )
    members = checkpointed(pick_counts.join(event_roots.distinct(), "event_id"))
    groups = members.groupBy("root").agg(
        min_by("event_id", struct(-col("n_picks"), "event_id")).alias("kept_id"),
        count("*").alias("group_size"),
    )
    survivors = join_lookup(members, checkpointed(groups), "root")
    return checkpointed(survivors.select("event_id", "kept_id", "group_size"))


def build_id_map(quakes: DataFrame, survivors: DataFrame) -> DataFrame:
    """Extend :func:`choose_survivors` output to all quakes, mapping non-duplicates to themselves."""
    return join_lookup(quakes.select("event_id"), survivors, "event_id", "left").select(
        "event_id",
        coalesce("kept_id", "event_id").alias("kept_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def merge_entries(quakes: DataFrame, survivors: DataFrame) -> DataFrame:
    """Deduplicate the catalog, filling in each survivor's missing picks from its duplicates.

    For each station and phase it lacks, the survivor gets the group's earliest pick with a finite
    arrival time. Ties are broken by lowest event id, then by array position. Picks are selected
    before the shuffle, so the number collected per event is bounded by the size of the station
    network rather than the size of the group.
    """
    is_survivor = col("event_id") == col("kept_id")
    picks = (
        join_lookup(quakes, survivors, "event_id")
        .select(
            "kept_id", "event_id", posexplode("observations").alias("place", "pick")
        )
        .withColumn("time", finite("pick.arrival_time"))
        .filter(
            all_not_null("pick.station", "pick.phase")
            & (is_survivor | all_not_null("time"))
        )
    )
    earliest_picks = picks.groupBy("kept_id", "pick.station", "pick.phase").agg(
        bool_or(is_survivor).alias("held"),
        F.min(struct("time", "event_id", "place", "pick")).alias("first"),
    )
    missing_picks = (
        earliest_picks.filter(~col("held"))
        .groupBy(col("kept_id").alias("event_id"))
        .agg(sort_array(collect_list("first"))["pick"].alias("gained"))
    )
    merged_observations = coalesce(concat("observations", "gained"), "observations")
    # Use a sort-merge join: variable-length pick arrays cannot be size-checked for a broadcast.
    merged = (
        join_lookup(quakes, survivors.filter(is_survivor), "event_id", "left_semi")
        .join(missing_picks.hint("merge"), "event_id", "left")
        .withColumn("observations", merged_observations)
    )
    non_duplicates = join_lookup(quakes, survivors, "event_id", "left_anti")
    return non_duplicates.select(*quakes.columns).union(merged.select(*quakes.columns))


def describe_merged(id_map: DataFrame, merged: DataFrame) -> DataFrame:
    """Add the merged event's pick count, station count and last arrival to each original id."""
    event_stats = merged.select(
        col("event_id").alias("kept_id"),
        length_or_zero("observations.station").alias("n_picks"),
        length_or_zero(recording_station_codes()).alias("n_stations"),
        array_max(transform("observations.arrival_time", finite)).alias("last_arrival"),
    )
    with_stats = join_lookup(id_map, event_stats, "kept_id")
    return with_stats.select(*id_map.columns, "n_picks", "n_stations", "last_arrival")


def _build_duplicate_edges(quakes: DataFrame) -> DataFrame:
    """Build edges ``a, b`` with the same connected components as the full set of duplicate pairs.

    Entries with an identical origin and station set match each other and the same other entries.
    Each is linked to the one with the lowest id, and only that representative is compared, so
    n copies produce O(n) edges instead of O(n^2).
    """
    station_codes = sort_array(recording_station_codes())
    signature = unhex(sha2(to_json(struct(*ORIGIN, station_codes)), 256)).alias(
        "signature"
    )
    comparable = quakes.filter(
        all_not_null(*ORIGIN) & (length_or_zero(station_codes) > 0)
    )
    signatures = checkpointed(comparable.select("event_id", signature))
    groups = signatures.groupBy("signature").agg(
        F.min("event_id").alias("a"), count("*").alias("n")
    )
    repeated = join_lookup(
        signatures, checkpointed(groups.filter(col("n") > 1)), "signature"
    )
    exact_duplicates = checkpointed(
        repeated.filter(col("event_id") != col("a")).select("a", "event_id")
    )
    pairs = find_duplicates(
        join_lookup(quakes, exact_duplicates, "event_id", "left_anti")
    )
    return exact_duplicates.union(pairs.select("event_id", "other_id")).toDF("a", "b")
