"""Choose sites for new stations to give as many earthquakes as possible good azimuthal coverage.

A quake is "exposed" if it has an azimuthal gap of 180 degrees or more. Only these ``gaps`` are
tracked: one per exposed quake, or two if its stations lie exactly opposite each other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    atan2,
    ceil,
    col,
    concat,
    degrees,
    desc,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from tremorline.functions import geo
from tremorline.functions.columns import evaluate_once
from tremorline.operators.coverage import station_azimuths
from tremorline.runtime import checkpointed

SITES_PER_DEGREE = 10
WIDE_GAP_DEGREES = 180.0
# Inclusive range of epicentral distances at which a new station helps to locate a quake.
NEAREST_KM, FARTHEST_KM = 1.0, 50.0

_SITE_KEY = ("node_x", "node_y")
_PLAN_SCHEMA = "place int, node_x int, node_y int, n_gained bigint, n_exposed bigint"


def choose_sites(
    quakes: DataFrame, stations: DataFrame, n_sites: int = 10
) -> DataFrame:
    """Greedily select sites that leave the fewest quakes exposed, stopping early if none helps.

    ``node_x, node_y`` are in tenths of a degree; ties go to the southernmost, then westernmost site.
    ``n_gained`` counts the quakes a site newly covers, and ``n_exposed`` those still exposed.

    A site gets one vote per exposed quake whose gap it would close. Votes are pre-aggregated before
    the shuffle, and after each selection are recomputed only for quakes in range of the new site.
    """
    gaps = evaluate_once(
        station_azimuths(quakes, stations), gaps=_wide_gaps("azimuths")
    )
    exposed = checkpointed(
        gaps.filter(size("gaps") > 0).select("longitude", "latitude", "gaps")
    )
    n_exposed = exposed.count()
    votes = _compute_site_votes(exposed, [], 1)
    selected, plan = [], []
    for rank in range(1, n_sites + 1):
        totals = checkpointed(
            votes.groupBy(*_SITE_KEY).agg(F.sum("votes").alias("votes"))
        )
        best = totals.orderBy(desc("votes"), "node_y", "node_x").first()
        if best is None or best.votes == 0:
            break
        site = (best.node_x, best.node_y)
        n_exposed -= best.votes
        plan.append((rank, *site, best.votes, n_exposed))
        in_range = exposed.filter(_azimuth_of_site(*map(lit, site)).isNotNull())
        votes = totals.union(_compute_site_votes(in_range, selected, -1)).union(
            _compute_site_votes(in_range, [*selected, site], 1)
        )
        selected.append(site)
    return quakes.sparkSession.createDataFrame(plan, _PLAN_SCHEMA)


def _compute_site_votes(
    exposed: DataFrame, selected: Sequence[tuple[int, int]], weight: int
) -> DataFrame:
    """Return one vote per quake and site that would close its gap, given the ``selected`` sites."""
    if selected:
        sites = array(*(array(*map(lit, site)) for site in selected))
        azimuths = transform(sites, lambda site: _azimuth_of_site(site[0], site[1]))
        exposed = evaluate_once(exposed, gaps=aggregate(azimuths, "gaps", _narrow_gaps))

    def explode_nearby_nodes(coord_col: str, km_per_degree: Column) -> Column:
        # Cap the radius: near a pole the planar projection wraps and would repeat sites endlessly.
        radius_deg = least(FARTHEST_KM / F.abs(km_per_degree), lit(180.0))
        first = floor((col(coord_col) - radius_deg) * SITES_PER_DEGREE)
        last = ceil((col(coord_col) + radius_deg) * SITES_PER_DEGREE)
        return explode(sequence(first.try_cast("int"), last.try_cast("int")))

    start = col("start")
    end = col("end")
    azimuth = col("azimuth")
    max_remaining_gap = greatest(_gap_width(start, azimuth), _gap_width(azimuth, end))
    candidates = (
        exposed.filter(size("gaps") == 1)
        .select("longitude", "latitude", inline("gaps"))
        .withColumn("node_y", explode_nearby_nodes("latitude", lit(geo.KM_PER_DEGREE)))
        .withColumn(
            "node_x",
            explode_nearby_nodes("longitude", geo.km_per_degree_east("latitude")),
        )
    )
    return (
        evaluate_once(candidates, azimuth=_azimuth_of_site(*map(col, _SITE_KEY)))
        .filter(
            _lies_within(azimuth, start, end) & (max_remaining_gap < WIDE_GAP_DEGREES)
        )
        .select(*_SITE_KEY, lit(weight).cast("bigint").alias("votes"))
    )


def _azimuth_of_site(node_x: Column, node_y: Column) -> Column:
    """Return the azimuth from the epicentre to a site, or null if its distance is out of range."""
    x, y = geo.offset_km(node_x / SITES_PER_DEGREE, node_y / SITES_PER_DEGREE)
    return when(
        geo.vector_norm(x, y).between(NEAREST_KM, FARTHEST_KM), degrees(atan2(x, y))
    )


def _wide_gaps(sorted_azimuths: str) -> Column:
    starts = array_distinct(sorted_azimuths)
    ends = concat(F.slice(starts, 2, size(starts)), F.slice(starts, 1, 1))
    return F.filter(zip_with(starts, ends, _gap), _is_wide)


def _narrow_gaps(gaps: Column, azimuth: Column) -> Column:
    """Return the wide gaps remaining after adding a station at ``azimuth``, which may be null."""

    def split_gap(gap: Column) -> Column:
        subgaps = array(_gap(gap.start, azimuth), _gap(azimuth, gap.end))
        return when(_lies_within(azimuth, gap.start, gap.end), subgaps).otherwise(
            array(gap)
        )

    return F.filter(flatten(transform(gaps, split_gap)), _is_wide)


def _gap(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _is_wide(gap: Column) -> Column:
    return _gap_width(gap.start, gap.end) >= WIDE_GAP_DEGREES


def _gap_width(start: Column, end: Column) -> Column:
    """Return the clockwise angle between two azimuths, or 360 degrees if they are equal."""
    return when(end > start, end).otherwise(end + 360) - start


def _lies_within(azimuth: Column, start: Column, end: Column) -> Column:
    after_start = azimuth > start
    before_end = azimuth < end
    return when(end > start, after_start & before_end).otherwise(
        after_start | before_end
    )
