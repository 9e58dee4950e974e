"""Check hazard maps, station siting and synthetic source recovery against brute force and known results."""

import math
from collections import Counter
from itertools import pairwise, product
from statistics import NormalDist

import numpy as np
import pytest

from tests.builders import (
    BASE_PICKS,
    ORIGIN_TIME,
    STATIONS,
    offset_to_lon_lat,
    frame,
    quake,
    to_sorted_rows,
)
from tremorline import schemas
from tremorline.operators import hazard, joins, recovery, siting
from tremorline.operators.custom import earliest_stations

YEAR = 365.25 * 86400
SOURCE_SCHEMA = "event_id long, magnitude double, longitude double, latitude double"


def planar_offset_km(point, centre):
    east = 111.1 * math.cos(math.radians(centre[1])) * (point[0] - centre[0])
    return east, 111.1 * (point[1] - centre[1])


def compute_site_means(sources):
    x, y = np.meshgrid(np.arange(-1800, 1800), np.arange(-900, 901), sparse=True)
    grid_lon = np.radians(x / 10)
    grid_lat = np.radians(y / 10)
    means = {}
    for event_id, magnitude, *position in sources:
        lon, lat = np.radians(position)
        cosine = np.sin(lat) * np.sin(grid_lat) + np.cos(lat) * np.cos(
            grid_lat
        ) * np.cos(grid_lon - lon)
        for row, column in zip(
            *np.nonzero(cosine >= math.cos(math.radians(100 / 111.1)))
        ):
            distance_km = 111.1 * math.degrees(math.acos(min(cosine[row, column], 1)))
            mean = 0.9 * magnitude - 3.5 - 0.65 * math.log(distance_km**2 + 100)
            means.setdefault((column - 1800, row - 900), {})[event_id] = mean
    return means


@pytest.mark.parametrize(
    ("exceedances", "broadcast_rows"), [(0.004, 500_000), (2.0, 10)]
)
def test_hazard_matches_brute_force(spark, monkeypatch, exceedances, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", broadcast_rows)
    samples = np.random.default_rng(1).uniform(
        [2, -122.3, 45.8], [3, -121.7, 46.2], (20, 3)
    )
    sources = [(n, *sample) for n, sample in enumerate(samples.tolist())]
    sources += [
        (31, 4.0, 179.97, 0.02),
        (30, 4.0, 179.97, 0.02),
        (32, 3.0, 10.0, 89.13),
    ]
    sources_df = frame(spark, sources, SOURCE_SCHEMA)
    sites = hazard.hazard_at_sites(sources_df, exceedances).collect()
    site_means = compute_site_means(sources)
    assert sorted((site.node_x, site.node_y) for site in sites) == sorted(site_means)

    def expected_exceedances(means, acceleration):
        return sum(
            NormalDist(math.log(acceleration), 0.6).cdf(mean) for mean in means.values()
        )

    for site in sites:
        means = site_means[site.node_x, site.node_y]
        assert site.n_sources == len(means)
        assert site.main_source == min(
            n for n in means if means[n] >= max(means.values()) - 1e-9
        )
        if len(means) <= exceedances:
            assert site.pga_g is None
        else:
            assert expected_exceedances(means, site.pga_g * 1.004) < exceedances
            assert expected_exceedances(means, site.pga_g / 1.004) > exceedances


def test_hazard_excludes_blasts_and_aftershocks_but_catalog_duration_uses_all_events(
    spark,
):
    rows = [
        quake(1, magnitude=5.0, event_type=None),
        quake(2, magnitude=4.0, ref_time=ORIGIN_TIME + 60),
        quake(3, magnitude=6.0, ref_time=ORIGIN_TIME + 5 * YEAR, event_type="X"),
        quake(4, latitude=None, ref_time=ORIGIN_TIME + 237.5 * YEAR),
    ]
    sites_df = hazard.map_hazard(frame(spark, rows, schemas.QUAKE_SCHEMA))
    # The catalog spans half the return period, so the expected PGA is the single source's median.
    median = pytest.approx(math.exp(1 - 0.65 * math.log(100)), rel=1e-3)
    assert to_sorted_rows(sites_df.filter("node_x = -1220 AND node_y = 460")) == [
        (-1220, 460, 1, median, 1)
    ]


def brute_force_plan(events):
    def has_azimuthal_gap(offsets):
        azimuths = sorted(math.degrees(math.atan2(*offset)) for offset in offsets)
        return max(b - a for a, b in pairwise([*azimuths, azimuths[0] + 360])) >= 180

    def with_site(centre, offsets, y, x):
        offset = planar_offset_km((x / 10, y / 10), centre)
        return [*offsets, offset] if 1 <= math.hypot(*offset) <= 50 else offsets

    events = [
        (centre, offsets) for centre, offsets in events if has_azimuthal_gap(offsets)
    ]
    for rank in range(1, 11):
        sites = product(range(448, 473), range(-1235, -1204))
        gains = Counter(
            s
            for s in sites
            for event in events
            if not has_azimuthal_gap(with_site(*event, *s))
        )
        if not gains:
            return
        y, x = min(gains, key=lambda site: (-gains[site], site))
        events = [
            (centre, with_site(centre, offsets, y, x)) for centre, offsets in events
        ]
        events = [
            (centre, offsets)
            for centre, offsets in events
            if has_azimuthal_gap(offsets)
        ]
        yield rank, x, y, gains[y, x], len(events)


@pytest.mark.parametrize("count", [3, 90])
def test_sites_match_brute_force(spark, count):
    rng = np.random.default_rng(count)
    positions = {code: (lon, lat) for code, lon, lat, _ in STATIONS[:5]}
    centres = rng.uniform([-122.7, 45.4], [-121.3, 46.6], (count, 2)).tolist()
    cases = [
        (c, rng.choice(list(positions), rng.integers(1, 5)).tolist()) for c in centres
    ]
    # Edge cases: exactly between two stations (twice), the same with a third to one side, and at a station.
    cases += [((-122.25, 46.0), ["AAA", "DDD"])] * 2 + [
        ((-122.25, 46.0), ["AAA", "DDD", "BBB"])
    ]
    cases += [((-122.25, 46.25), ["AAA", "CCC"])]
    rows = [
        quake(n, [(code, "S", 1.0) for code in codes], longitude=lon, latitude=lat)
        for n, ((lon, lat), codes) in enumerate(cases)
    ]
    rows += [quake(-1, latitude=None), quake(-2, [("NLA", "P", 1.0)])]
    catalog = frame(spark, rows, schemas.QUAKE_SCHEMA), frame(
        spark, STATIONS, schemas.STATION_SCHEMA
    )
    events = [
        (c, [planar_offset_km(positions[code], c) for code in codes])
        for c, codes in cases
    ]
    assert sorted(to_sorted_rows(siting.choose_sites(*catalog))) == list(
        brute_force_plan(events)
    )


def test_no_sites_are_chosen_for_polar_or_out_of_range_coordinates(spark):
    one_pick = BASE_PICKS[:1]
    rows = [
        quake(1, one_pick, latitude=90.0),
        quake(2, one_pick, longitude=1e300, latitude=-1e12),
    ]
    catalog = frame(spark, rows, schemas.QUAKE_SCHEMA), frame(
        spark, STATIONS, schemas.STATION_SCHEMA
    )
    assert siting.choose_sites(*catalog).isEmpty()


def test_locators_are_scored_against_synthetic_source(spark):
    rows = [quake(-4), quake(7, BASE_PICKS[:3])]
    catalog = frame(spark, rows, schemas.QUAKE_SCHEMA), frame(
        spark, STATIONS * 2, schemas.STATION_SCHEMA
    )
    scores = to_sorted_rows(
        recovery.score_recovery(*catalog, earliest_stations, {"k": 1})
    )
    # Event ID -4 gives remainders 9 and 7, which offset its synthetic source 2.7 km east and 1.8 km north.
    nearest = (-121.75, 46.25)
    node = (*offset_to_lon_lat(3, 2), math.hypot(0.3, 0.2))
    expected = {
        "centroid": (-122, 46, math.hypot(2.7, 1.8)),
        "custom": (
            *nearest,
            math.dist(planar_offset_km(nearest, (-122, 46)), (2.7, 1.8)),
        ),
        "grid": node,
        "grid_demeaned": node,
    }
    assert scores == [
        pytest.approx((-4, name, *result)) for name, result in expected.items()
    ]
    unlocated_df = recovery.score_recovery(*catalog, earliest_stations, {"k": 5})
    assert to_sorted_rows(unlocated_df.filter("locator = 'custom'")) == [
        (-4, "custom", None, None, None)
    ]
