"""Analyse travel times and residuals to assess pick quality, clock drift and wave speeds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    inline,
    lit,
    median,
    percentile_approx,
    regr_intercept,
    regr_slope,
    trunc,
    when,
)

from tremorline.functions import geo, misfit
from tremorline.functions.columns import all_not_null
from tremorline.functions.misfit import Grid
from tremorline.functions.times import utc_date
from tremorline.operators.picks import (
    catalog_residual,
    gather_picks,
    station_positions,
    timed_picks,
    unnest_picks,
)
from tremorline.operators.quantiles import summarise_with_quantiles
from tremorline.operators.solving import solve_events
from tremorline.runtime import checkpointed

BODY_WAVES = ("P", "S")


def flag_outlying_picks(
    quakes: DataFrame, stations: DataFrame, threshold_s: float = 2.0
) -> DataFrame:
    """Return P and S pick distances and residuals, flagging outliers from each quake's median."""
    picks = timed_picks(quakes, stations, BODY_WAVES).withColumn(
        "residual", catalog_residual()
    )
    event_median = median("residual").over(Window.partitionBy("event_id"))
    is_outlier = (F.abs(col("residual") - event_median) > threshold_s).alias("outlier")
    return picks.select(
        "event_id", "pick_no", "station", "phase", "distance_km", "residual", is_outlier
    )


def calibrate_pick_quality(quakes: DataFrame, stations: DataFrame) -> DataFrame:
    """Compare reported pick uncertainty with observed error per phase and quality code.

    A pick's error is its residual's absolute deviation from the median for its quake and phase,
    in groups of at least four picks. The result shows whether uncertainty weighting is justified.
    """
    phase_window = Window.partitionBy("event_id", "phase")
    errors = (
        timed_picks(quakes, stations, BODY_WAVES, "pick_quality", "uncertainty")
        .withColumn("residual", catalog_residual())
        .withColumn(
            "error", F.abs(col("residual") - median("residual").over(phase_window))
        )
        .withColumn("n_peers", count("*").over(phase_window))
        .filter((col("n_peers") >= 4) & all_not_null("pick_quality"))
    )
    return summarise_with_quantiles(
        checkpointed(errors.select("phase", "pick_quality", "uncertainty", "error")),
        ["phase", "pick_quality"],
        "error",
        {"median_error_s": 0.5, "p90_error_s": 0.9},
        count("*").alias("n_picks"),
        avg("uncertainty").alias("mean_stated_s"),
    )


def find_clock_drift(
    quakes: DataFrame,
    stations: DataFrame,
    threshold_s: float = 0.75,
    min_picks: int = 3,
) -> DataFrame:
    """Return each station's monthly median P residual, flagged if far from its overall median."""
    picks = checkpointed(
        timed_picks(quakes, stations).select(
            "station",
            trunc(utc_date(col("ref_time")), "month").alias("month_start"),
            catalog_residual().alias("residual"),
        )
    )
    station_medians = summarise_with_quantiles(
        picks, ["station"], "residual", {"station_median": 0.5}
    )
    monthly_medians = summarise_with_quantiles(
        picks,
        ["station", "month_start"],
        "residual",
        {"month_median": 0.5},
        count("*").alias("n_picks"),
    )
    return (
        monthly_medians.filter(col("n_picks") >= min_picks)
        .join(station_medians, "station")
        .withColumn(
            "suspect", F.abs(col("month_median") - col("station_median")) > threshold_s
        )
    )


def travel_time_curve(
    quakes: DataFrame, stations: DataFrame, band_km: int = 10
) -> DataFrame:
    """Compute exact quantiles of the observed travel time per phase and distance band."""
    band = (
        (floor(col("distance_km") / band_km) * band_km).try_cast("int").alias("band_km")
    )
    picks = timed_picks(quakes, stations, BODY_WAVES)
    return summarise_with_quantiles(
        checkpointed(picks.select("phase", band, "distance_km", "travel_time")),
        ["phase", "band_km"],
        "travel_time",
        {"p10_s": 0.1, "median_s": 0.5, "p90_s": 0.9},
        count("*").alias("n_picks"),
        avg("distance_km").alias("mean_km"),
    )


def sketch_residual_quantiles(
    quakes: DataFrame, stations: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Approximate residual quantiles per station and phase in one pass.

    The relative rank error is ``1 / accuracy``.
    """
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    estimates = percentile_approx(
        catalog_residual(), list(quantiles.values()), accuracy
    )
    quantile_cols = [
        estimates[index].alias(name) for index, name in enumerate(quantiles)
    ]
    picks = timed_picks(quakes, stations, BODY_WAVES)
    return picks.groupBy("station", "phase").agg(
        count("*").alias("n_picks"), *quantile_cols
    )


def fit_velocity_ratio(quakes: DataFrame, min_stations: int = 3) -> DataFrame:
    """Fit each quake's Wadati line by regressing S-P time on P arrival time across its stations.

    The slope gives ``vp_vs``, and the x-intercept gives ``lead_s``, the time from the origin to
    the first P arrival. Neither requires a position or a header.
    """
    time = col("arrival_time")
    p = col("p")
    s = col("s")
    arrivals = (
        unnest_picks(quakes, "station", "phase", "arrival_time")
        .filter(all_not_null("station") & col("phase").isin(*BODY_WAVES))
        .repartition("event_id")
        .groupBy("event_id", "station")
        .agg(
            F.min(when(col("phase") == "P", time)).alias("p"),
            F.min(when(col("phase") == "S", time)).alias("s"),
        )
        .filter(s > p)
        .withColumn("since_first", p - F.min(p).over(Window.partitionBy("event_id")))
    )
    fits = arrivals.groupBy("event_id").agg(
        count("*").cast("int").alias("n_stations"),
        regr_slope(s - p, "since_first").alias("slope"),
        regr_intercept(s - p, "since_first").alias("intercept"),
    )
    slope = col("slope")
    return fits.filter((col("n_stations") >= min_stations) & slope.isNotNull()).select(
        "event_id",
        "n_stations",
        (1 + slope).alias("vp_vs"),
        when(slope > 0.01, col("intercept") / slope).alias("lead_s"),
    )


def fit_station_corrections(
    quakes: DataFrame, stations: DataFrame, iterations: int = 3, grid: Grid = Grid()
) -> tuple[DataFrame, DataFrame]:
    """Iteratively relocate all quakes and add each station's median residual to its correction.

    Returns the corrections ``(station, n_picks, correction)`` in seconds, and the quakes'
    locations ``(event_id, longitude, latitude, origin_shift)`` from the last iteration.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")

    def relocate(x, y, travel_time):
        residuals = grid.residuals(x, y, travel_time, geo.P_SPEED)
        surface, origin_shifts = misfit.least_squares(residuals)
        node = misfit.argmin_with_tolerance(surface)
        return *grid.offsets(node), misfit.value_at(origin_shifts, node)

    def correct_travel_time(pair: Column) -> Column:
        return pair.pick.arrival_time - col("ref_time") - pair.site.correction

    positions = station_positions(stations)
    sites = positions.withColumn("correction", lit(0.0))
    distance = geo.vector_norm(col("x") - col("node_x"), col("y") - col("node_y"))
    residual = col("travel_time") - distance / geo.P_SPEED - col("origin_shift")
    schema = "node_x double, node_y double, origin_shift double"
    corrections = None
    for _ in range(iterations):
        if corrections is not None:
            sites = positions.join(corrections.drop("n_picks"), "station")
        events = gather_picks(
            quakes,
            sites,
            4,
            station=lambda pair: pair.pick.station,
            travel_time=correct_travel_time,
        )
        located = checkpointed(
            solve_events(events, relocate, schema, grid.size, keep_picks=True)
        )
        picks = located.select("node_x", "node_y", "origin_shift", inline("picks"))
        updates = summarise_with_quantiles(
            picks.select("station", residual.alias("left")),
            ["station"],
            "left",
            {"correction": 0.5},
            count("*").alias("n_picks"),
        )
        if corrections is not None:
            by_station = updates.unionByName(corrections).groupBy("station", "n_picks")
            updates = by_station.agg(F.sum("correction").alias("correction"))
        corrections = checkpointed(updates)
    position = geo.shift_epicentre("node_x", "node_y")
    return corrections, located.select("event_id", *position, "origin_shift")
