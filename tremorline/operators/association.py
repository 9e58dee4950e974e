"""Associate automatic picks into earthquakes using only their times and stations.

Each pass processes the picks that are still unmatched, until a pass finds no new earthquake.

1. Picks are downsampled to one *onset* per station, wave type and second, which bounds the row
   count of any time window.
2. A P onset followed by others at nearby stations may be a quake's first arrival. The earliest
   untried such onset in each map cell and short time slot is a *seed*.
3. The onsets that could share a source with a seed are collected, and a grid search around the
   seed's station finds the origin that explains most of them.
4. Origins are matched to all picks that fit them. An origin that loses most of its picks to a
   better supported or previously found origin is dropped as a duplicate.

Finally, each pick is assigned to its most likely earthquake.

Picks are bucketed by time slot once and keep that partitioning through all passes; seeds and
origins are shuffled or broadcast to them. Seed-onset pairs and candidate matches grow faster than
the feed, so they are aggregated within their slot and never materialised. Only a skewed feed with
an oversized slot is reshuffled at each step, which then splits that slot.
Later passes search for seeds only in the time blocks changed by the previous pass.
"""

import math
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    floor,
    greatest,
    hypot,
    lit,
    log,
    percentile_approx,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    timestamp_millis,
    upper,
    when,
    xxhash64,
)

from tremorline.functions import geo, misfit
from tremorline.functions.columns import all_not_null
from tremorline.functions.misfit import Grid
from tremorline.functions.times import epoch_seconds
from tremorline.operators.joins import (
    PIECE_ROWS,
    fits_broadcast,
    join_lookup,
    join_splitting_hot_keys,
)
from tremorline.operators.keyed import latest_per_key
from tremorline.operators.picks import attach_positions, with_station_offsets
from tremorline.operators.solving import solve_events
from tremorline.runtime import checkpointed
from tremorline.schemas import STATION_POSITION_COLUMNS
from tremorline.sources.buckets import BucketSpec, buckets_for

_SEED_SLOT_S = 10
# A seed needs this many P onsets, including its own, within this distance.
_NEARBY_ONSETS, _NEARBY_KM = 3, 100.0
# Maximum delay after the seed for a P or S wave to reach the seed's own station.
_P_SLACK_S, _S_SLACK_S = 1.5, 10.0
_NEARBY_S = _NEARBY_KM / geo.P_SPEED + _P_SLACK_S
# Changes are tracked in time blocks (the `stretch` column) of this many seed slots.
_SLOTS_PER_STRETCH = 6
# Seed slots per partitioning slot; large enough that few onsets are replicated to a second slot.
_SEED_SLOTS_PER_SLOT = 24
# Grid step in km and P residual tolerance in seconds for each search, coarse to fine.
_SEARCHES = ((10.0, 2.2), (2.0, 1.0))
_GRID_REACH = 7
# Wavefront distance tolerance for matching a pick to an origin: km, plus km per km of distance.
_SLACK_KM, _SLACK_PER_KM = 9.0, 0.03

_PLACED = ("station", *STATION_POSITION_COLUMNS, "speed")
_SEED = ("seed_time", "longitude", "latitude")
_QUAKE = ("group_id", "origin_at", "longitude", "latitude", "n_stations")


def associate_picks(
    feed: DataFrame,
    stations: DataFrame,
    min_stations: int = 4,
    locate_km: float = 150.0,
) -> DataFrame:
    """Return one row per distinct pick with its associated earthquake, if any.

    ``group_id`` identifies the earthquake by its minimum ``pick_id``. ``origin_at``, ``longitude``,
    ``latitude`` and ``n_stations`` describe it, and ``residual`` is the pick's misfit in seconds.
    All are null for false triggers and for picks without a usable time, phase or station position.
    The feed's own event ids are ignored.

    An origin is located from the stations within ``locate_km`` of its first arrival, and then
    matched to picks from the whole network. All time windows are derived from these distances and
    the wave speeds.
    """
    time = epoch_seconds("arrived_at")
    # Picks without a time only need to be co-located with their duplicates.
    slot = coalesce(_slot_of(time), xxhash64("pick_id")).alias("slot")
    messages = feed.select("pick_id", "station", "phase", "arrived_at", slot)
    with buckets_for(messages, "slot", PIECE_ROWS) as buckets:
        picks = checkpointed(buckets.deal(messages).distinct())
        valid_picks = picks.select(
            "slot",
            "pick_id",
            "station",
            time.alias("time"),
            geo.wave_speed(upper(substring("phase", 1, 1))).alias("speed"),
        ).filter(all_not_null("time", "speed"))
        placed = buckets.store(
            attach_positions(valid_picks, stations, spread_by="pick_id")
        )
        find_matches = partial(
            _find_candidate_matches,
            longest_travel_s=_max_travel_time_s(placed),
            buckets=buckets,
        )
        # If ids are unique, all matches for an id are in one slot and can be ranked within it.
        ids_are_unique = (
            placed.groupBy("pick_id").count().filter(col("count") > 1).isEmpty()
        )
        pick_key = ["slot", "pick_id"] if ids_are_unique else ["pick_id"]

        lookahead_s = max(_locate_window_s(locate_km), _NEARBY_S)
        unmatched, changed, tried_seeds, origins_by_pass = placed, None, [], []
        while True:
            active_picks = _filter_to_time_blocks(
                unmatched, "time", changed, lookahead_s
            )
            onsets = _with_lookahead(_thinned(active_picks), lookahead_s, buckets)
            tried_seeds.append(checkpointed(_find_seeds(onsets, tried_seeds, changed)))
            origins = checkpointed(
                _propose_origins(tried_seeds[-1], onsets, min_stations, locate_km)
            )
            marked_matches = _mark_best_matches(
                find_matches(unmatched, origins), pick_key
            )
            accepted = checkpointed(
                _drop_duplicate_origins(origins, marked_matches, min_stations)
            )
            if origins_by_pass and not accepted.isEmpty():
                accepted = checkpointed(
                    _revalidate_origins(accepted, find_matches(placed, accepted))
                )
            origins_by_pass.append(accepted)
            if accepted.isEmpty():
                break
            unmatched = _store_unmatched_picks(
                unmatched, find_matches(unmatched, accepted), buckets, ids_are_unique
            )
            changed = _find_changed_time_blocks(tried_seeds[-1], accepted)
        all_origins = reduce(DataFrame.unionByName, origins_by_pass)
        all_origins = checkpointed(
            _with_median_distance(all_origins, find_matches(placed, all_origins))
        )
        assigned = _assign_picks(
            find_matches(placed, all_origins), all_origins, pick_key, min_stations
        )
    return picks.drop("slot").join(assigned, "pick_id", "left")


def uncatalogued_quakes(
    associated: DataFrame,
    quakes: DataFrame,
    within_s: int = 20,
    within_km: float = 100.0,
) -> DataFrame:
    """Return the earthquakes from :func:`associate_picks` that have no nearby catalog entry."""
    detected = checkpointed(
        associated.filter(all_not_null("group_id"))
        .groupBy(*_QUAKE)
        .agg(count("*").alias("n_picks"))
        .withColumn("earliest", epoch_seconds("origin_at") - within_s)
    )
    catalog = quakes.filter(all_not_null("ref_time")).select(
        "event_id",
        "ref_time",
        struct("longitude", "latitude").alias("entry"),
        floor(col("ref_time") / (2 * within_s)).alias("slot"),
    )
    distance = geo.vector_norm(
        *geo.offset_km(col("entry.longitude"), col("entry.latitude"))
    )
    matched = (
        join_splitting_hot_keys(
            catalog,
            detected.withColumn("slot", _overlapping_slots("earliest", 2 * within_s)),
            "slot",
        )
        .filter((col("ref_time") - col("earliest")).between(0, 2 * within_s))
        .filter(distance.isNull() | (distance <= within_km))
    )
    return detected.join(
        matched.select("group_id").distinct(), "group_id", "left_anti"
    ).drop("earliest")


def _overlapping_slots(time: str, seconds: float) -> Column:
    """Explode to the two ``seconds``-wide slots that overlap ``[time, time + seconds]``."""
    first_slot = floor(col(time) / seconds)
    return explode(array(first_slot, first_slot + 1))


def _network_span_km(placed: DataFrame) -> float:
    """Return an upper bound on the distance from a station with picks to any candidate origin."""
    extents = (F.max(axis) - F.min(axis) for axis in STATION_POSITION_COLUMNS)
    span_degrees = placed.agg(geo.vector_norm(*extents)).first()[0] or 0.0
    search_km = 2 * _GRID_REACH * sum(step_km for step_km, _ in _SEARCHES)
    return min(span_degrees, 180.0) * geo.KM_PER_DEGREE + search_km


def _max_travel_time_s(placed: DataFrame) -> float:
    """Return an upper bound on the travel time from an origin to a matching pick."""
    path_km = (
        _network_span_km(placed) * (1 + _SLACK_PER_KM)
        + geo.TYPICAL_DEPTH_KM
        + _SLACK_KM
    )
    return path_km / geo.S_SPEED


def _locate_window_s(locate_km: float) -> float:
    return locate_km / geo.S_SPEED + _S_SLACK_S


def _slot_of(time: Column) -> Column:
    return floor(floor(time / _SEED_SLOT_S) / _SEED_SLOTS_PER_SLOT)


def _explode_slots(df: DataFrame, since: Column, until: Column) -> DataFrame:
    """Replicate each row to every ``slot`` that its time range overlaps."""
    return df.withColumn("slot", explode(sequence(_slot_of(since), _slot_of(until))))


def _time_block_of(time: Column) -> Column:
    return floor(floor(time / _SEED_SLOT_S) / _SLOTS_PER_STRETCH).alias("stretch")


def _find_changed_time_blocks(seeds: DataFrame, origins: DataFrame) -> DataFrame | None:
    """Return the time blocks where the next pass can find a seed, or None if too many to broadcast.

    Once a seed is tried, the next one in its slot becomes eligible. Removing a matched pick may
    expose another in the same second, which can become a seed or confirm an earlier onset.
    """
    time_bounds = (col("origin_time") - _NEARBY_S - 1, col("last_claim") + 1)
    origin_blocks = origins.select(explode(sequence(*map(_time_block_of, time_bounds))))
    seed_blocks = seeds.select(_time_block_of(col("seed_time")))
    time_blocks = checkpointed(seed_blocks.union(origin_blocks).distinct())
    return time_blocks if fits_broadcast(time_blocks) else None


def _filter_to_time_blocks(
    df: DataFrame, time: str, time_blocks: DataFrame | None, lookahead_s: float = 0.0
) -> DataFrame:
    """Keep the rows in ``time_blocks`` or up to ``lookahead_s`` later; None keeps all rows."""
    if time_blocks is None:
        return df
    last_block = col("stretch") + math.ceil(
        lookahead_s / (_SEED_SLOT_S * _SLOTS_PER_STRETCH)
    )
    expanded_blocks = time_blocks.select(
        explode(sequence("stretch", last_block)).alias("stretch")
    )
    return df.join(
        broadcast(expanded_blocks),
        _time_block_of(col(time)) == col("stretch"),
        "left_semi",
    )


def _thinned(picks: DataFrame) -> DataFrame:
    onsets = picks.groupBy("slot", *_PLACED, floor("time")).agg(
        F.min("time").alias("time")
    )
    return onsets.select("slot", *STATION_POSITION_COLUMNS, "speed", "time")


def _replicate_to_seed_slots(onsets: DataFrame, lookahead_s: float) -> DataFrame:
    """Replicate each onset to every slot that can hold a seed up to ``lookahead_s`` before it."""
    return _explode_slots(onsets, col("time") - (lookahead_s + 1), col("time"))


def _with_lookahead(
    onsets: DataFrame, lookahead_s: float, buckets: BucketSpec
) -> DataFrame:
    """Store each slot's onsets with those in its lookahead window, shuffling only the latter."""
    replicas = _replicate_to_seed_slots(onsets, lookahead_s).filter(
        col("slot") != _slot_of(col("time"))
    )
    return buckets.store(onsets.unionByName(buckets.deal(replicas)))


def _propose_origins(
    seeds: DataFrame, onsets: DataFrame, min_stations: int, locate_km: float
) -> DataFrame:
    onset = struct("delay", "x", "y", "speed")
    onsets_by_seed = (
        _join_nearby_onsets(seeds, onsets, locate_km, _locate_window_s(locate_km))
        .groupBy("slot", *_SEED)
        .agg(sort_array(collect_list(onset)).alias("picks"))
        .filter(size(array_distinct(arrays_zip("picks.x", "picks.y"))) >= min_stations)
    )
    schema = "x double, y double, lead_s double, support double"
    solutions = solve_events(
        onsets_by_seed, _back_project, schema, Grid(_GRID_REACH).size
    )
    return solutions.filter(col("support") >= min_stations - 1).select(
        xxhash64(*_SEED).alias("origin_id"),
        (col("seed_time") - col("lead_s")).alias("origin_time"),
        *geo.shift_epicentre("x", "y"),
        "support",
    )


def _find_seeds(
    onsets: DataFrame, tried_seeds: list[DataFrame], changed: DataFrame | None
) -> DataFrame:
    """Find the earliest untried P onsets confirmed by nearby stations.

    Requiring confirmation filters out almost all false triggers.
    """
    p_onsets = onsets.filter(col("speed") == geo.P_SPEED)
    slot_onsets = _filter_to_time_blocks(
        p_onsets.filter(col("slot") == _slot_of(col("time"))), "time", changed
    )
    candidates = slot_onsets.select("slot", "time", *STATION_POSITION_COLUMNS).toDF(
        "slot", *_SEED
    )
    nearby = _join_nearby_onsets(candidates, p_onsets, _NEARBY_KM, _NEARBY_S)
    confirmed = (
        nearby.groupBy("slot", *_SEED).count().filter(col("count") >= _NEARBY_ONSETS)
    )
    if tried_seeds:
        previous_seeds = _filter_to_time_blocks(
            reduce(DataFrame.union, tried_seeds), "seed_time", changed
        )
        confirmed = confirmed.join(
            previous_seeds.hint("merge"), list(_SEED), "left_anti"
        )
    grouped = confirmed.groupBy(
        "slot", *geo.map_cell(1), floor(col("seed_time") / _SEED_SLOT_S)
    )
    return grouped.agg(F.min(struct(*_SEED)).alias("seed")).select("seed.*")


def _join_nearby_onsets(
    seeds: DataFrame, onsets: DataFrame, within_km: float, within_s: float
) -> DataFrame:
    """Join each seed to the nearby onsets that could share its source, including its own.

    An input that already has a ``slot`` column keeps it, which preserves its partitioning.
    """
    if "slot" not in seeds.columns:
        seeds = seeds.withColumn("slot", _slot_of(col("seed_time")))
    if "slot" not in onsets.columns:
        onsets = _replicate_to_seed_slots(onsets, within_s)
    pairs = seeds.join(onsets.hint("merge"), "slot").filter(
        (col("time") - col("seed_time")).between(0, within_s + 0.001)
    )
    # A wave's delay after reaching the seed's station is at most the inter-station travel time.
    tolerance_s = when(col("speed") == geo.P_SPEED, _P_SLACK_S).otherwise(_S_SLACK_S)
    return (
        with_station_offsets(pairs)
        .withColumn("delay", col("time") - col("seed_time"))
        .filter(col("distance_km") <= within_km)
        .filter(
            col("delay").between(0, col("distance_km") / col("speed") + tolerance_s)
        )
    )


def _back_project(x, y, delay, speed):
    """Find the grid node and lead time before the seed at which most onsets agree on an origin."""
    east, north = np.zeros((2, len(x), 1))
    for step_km, tolerance_s in _SEARCHES:
        grid = Grid(_GRID_REACH, step_km)
        ray_lengths = grid.ray_lengths(x - east, y - north, geo.TYPICAL_DEPTH_KM)
        lead_s = grid.ray_lengths(-east, -north, geo.TYPICAL_DEPTH_KM) / geo.P_SPEED
        residual = delay[..., None] + lead_s - ray_lengths / speed[..., None]
        fit = np.maximum(
            1 - (residual * (speed / (geo.P_SPEED * tolerance_s))[..., None]) ** 2, 0
        )
        # Among nodes with a similar fit, those near the first station are more likely.
        node = (fit.sum(axis=1) - 0.03 * lead_s[:, 0]).argmax(axis=1)
        node_x, node_y = grid.offsets(node[:, None])
        east, north = east + node_x, north + node_y
    support = misfit.value_at(fit.sum(axis=1), node)
    mean_residual = misfit.value_at((fit * residual).sum(axis=1), node) / support
    return (
        east[:, 0],
        north[:, 0],
        misfit.value_at(lead_s[:, 0], node) - mean_residual,
        support,
    )


def _find_candidate_matches(
    placed: DataFrame, origins: DataFrame, longest_travel_s: float, buckets: BucketSpec
) -> DataFrame:
    """Join each origin to every pick that fits it; ``off`` is the ratio of misfit to tolerance."""
    slot_origins = _explode_slots(
        origins, col("origin_time"), col("origin_time") + longest_travel_s
    )
    if buckets.count:
        candidates = placed.join(_with_join_hint(slot_origins), "slot")
    else:
        candidates = join_lookup(placed, slot_origins, "slot", spread_by="pick_id")
    distance = col("distance_km")
    travel_time = col("time") - col("origin_time")
    residual = travel_time - hypot(distance, lit(geo.TYPICAL_DEPTH_KM)) / col("speed")
    misfit_ratio = (
        F.abs(residual) * col("speed") / (_SLACK_KM + _SLACK_PER_KM * distance)
    )
    return (
        with_station_offsets(
            candidates.filter((travel_time >= 0) & _passes_prefilter(travel_time))
        )
        .withColumns({"residual": residual, "off": misfit_ratio})
        .filter(col("off") <= 1)
    )


def _with_join_hint(df: DataFrame) -> DataFrame:
    return df.hint("broadcast" if fits_broadcast(df) else "merge")


def _passes_prefilter(travel_time: Column) -> Column:
    """Check loose bounds that need no trigonometry, pruning most pairs before the exact test."""
    east, north = (
        geo.KM_PER_DEGREE * F.abs(col(f"station_{axis}") - col(axis))
        for axis in ("longitude", "latitude")
    )
    margin_km = _SLACK_KM + geo.TYPICAL_DEPTH_KM + 1
    return (travel_time * col("speed")).between(
        north * (1 - _SLACK_PER_KM) - margin_km,
        geo.vector_norm(east, north) * (1 + _SLACK_PER_KM) + margin_km,
    )


def _mark_best_matches(matches: DataFrame, pick_key: list[str]) -> DataFrame:
    """Set ``won_at`` to the station for each pick's best supported match, and null otherwise."""
    rank_window = Window.partitionBy(*pick_key).orderBy(
        desc("support"), desc("origin_id")
    )
    best_match_station = when(row_number().over(rank_window) == 1, col("station"))
    return matches.select("origin_id", "time", best_match_station.alias("won_at"))


def _store_unmatched_picks(
    picks: DataFrame, matches: DataFrame, buckets: BucketSpec, ids_are_unique: bool
) -> DataFrame:
    """Store the picks whose id is not in ``matches``."""
    if buckets.count and ids_are_unique:
        # Joining on the slot alone preserves bucketing; joining on the id would shuffle the picks.
        matched_ids = matches.groupBy("slot").agg(collect_set("pick_id").alias("taken"))
        is_matched = array_contains("taken", col("pick_id")).eqNullSafe(True)
        unmatched = picks.join(matched_ids.hint("merge"), "slot", "left").filter(
            ~is_matched
        )
        return buckets.store(unmatched.drop("taken"))
    matched_picks = _with_join_hint(checkpointed(matches.select("pick_id")))
    return buckets.store(
        buckets.deal(picks.join(matched_picks, "pick_id", "left_anti"))
    )


def _drop_duplicate_origins(
    origins: DataFrame, marked_matches: DataFrame, min_stations: int
) -> DataFrame:
    """Keep origins that are the best match for most of their unassigned picks, at enough stations.

    Adds ``n_won`` (best matches), ``n_claims`` (all matches) and ``last_claim`` (the time of the
    latest matched pick).
    """
    match_counts = marked_matches.groupBy("origin_id").agg(
        count("won_at").alias("n_won"),
        size(collect_set("won_at")).alias("n_stations"),
        count("*").alias("n_claims"),
        F.max("time").alias("last_claim"),
    )
    eligible_counts = match_counts.filter(col("n_stations") >= min_stations).drop(
        "n_stations"
    )
    return _filter_by_majority(origins, eligible_counts)


def _revalidate_origins(origins: DataFrame, matches: DataFrame) -> DataFrame:
    """Reapply the majority filter, counting matches to earlier quakes' picks against the origin."""
    match_counts = matches.groupBy("origin_id").agg(count("*").alias("n_claims"))
    return _filter_by_majority(origins.drop("n_claims"), match_counts)


def _filter_by_majority(origins: DataFrame, match_counts: DataFrame) -> DataFrame:
    joined = origins.join(match_counts.hint("merge"), "origin_id")
    return joined.filter(2 * col("n_won") > col("n_claims"))


def _with_median_distance(origins: DataFrame, matches: DataFrame) -> DataFrame:
    """Add ``km``, the median distance of each accepted origin's matches.

    A median shuffles every value, but accepted origins passed the majority filter, so there are
    fewer than two matches per pick overall.
    """
    medians = matches.groupBy("origin_id").agg(
        percentile_approx("distance_km", 0.5).alias("km")
    )
    return origins.drop("n_won", "n_claims", "last_claim").join(
        medians.hint("merge"), "origin_id"
    )


def _assign_picks(
    matches: DataFrame, origins: DataFrame, pick_key: list[str], min_stations: int
) -> DataFrame:
    """Assign each pick to its most likely origin, scored by fit, support and relative distance."""
    relative_distance = col("distance_km") / greatest("km", lit(_SLACK_KM))
    score = log("support") - relative_distance - geo.squared_norm(2 * col("off"))
    scored = matches.select(
        *pick_key, "origin_id", "station", "residual", score.alias("odds")
    )
    best_matches = checkpointed(
        latest_per_key(scored, pick_key, ["odds", "origin_id"]).drop("slot", "odds")
    )
    groups = best_matches.groupBy("origin_id").agg(
        F.min("pick_id").alias("group_id"),
        size(collect_set("station")).alias("n_stations"),
    )
    origin_at = timestamp_millis(F.round(col("origin_time") * 1000).cast("bigint"))
    quakes = checkpointed(
        groups.filter(col("n_stations") >= min_stations)
        .join(origins.withColumn("origin_at", origin_at).hint("merge"), "origin_id")
        .select("origin_id", *_QUAKE)
    )
    assigned = join_lookup(best_matches, quakes, "origin_id", spread_by="pick_id")
    return assigned.select("pick_id", *_QUAKE, "residual")
