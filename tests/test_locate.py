"""Tests for the standard location methods and custom locators on small synthetic events."""

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException

from tests.builders import (
    BASE_PICKS,
    STATIONS,
    index_by_key,
    offset_to_lon_lat,
    document,
    frame,
    to_sorted_rows,
)
from tests.comparing import assert_same_rows
from tremorline import schemas
from tremorline.operators import custom, network
from tremorline.operators.documents import parse_archive_events
from tremorline.operators.locate import locate
from tremorline.operators.picks import LOCATOR_COLUMNS, build_locator_input
from tremorline.runtime import checkpointed

EVENTS = {
    1: BASE_PICKS,
    2: [(station, phase, time + 0.5) for station, phase, time in BASE_PICKS],
    3: BASE_PICKS[:1],
    4: [("BBB", "S", 10.2)],
    5: [("ZZZ", "P", 5.0)],
    6: [],
    7: [*BASE_PICKS[:2], ("AAA", "S", 11.09)],
    8: [*BASE_PICKS, ("NLA", "P", 7.0)],
    9: [*BASE_PICKS, ("NLO", "P", 7.0)],
}
SOURCE, CORNER = (3, -4), (-10, -10)
NODES = {1: SOURCE, 2: SOURCE, 3: CORNER, 4: CORNER, 7: SOURCE, 8: SOURCE, 9: CORNER}


def parse_event_lines(spark, lines):
    return parse_archive_events(
        frame(spark, [(line,) for line in lines], "json_line string")
    )


def positions(locations):
    return {
        key: (row.longitude, row.latitude)
        for key, row in index_by_key(locations).items()
    }


def approx_node_coordinates(nodes):
    return {
        key: pytest.approx(offset_to_lon_lat(*node), abs=1e-9)
        for key, node in nodes.items()
    }


@pytest.fixture(scope="module")
def events(spark):
    return checkpointed(
        parse_event_lines(spark, [document(*event) for event in EVENTS.items()])
    )


@pytest.fixture(scope="module")
def stations(spark):
    return frame(spark, STATIONS, schemas.STATION_SCHEMA)


def test_catalog_method_keeps_events_without_picks(events, stations):
    assert to_sorted_rows(locate(events, stations, 0)) == [
        (key, -122.0, 46.0, 0) for key in EVENTS
    ]


def test_centroid_counts_stations_per_pick_and_skips_nulls_per_coordinate(
    events, stations
):
    actual = positions(locate(events, stations, 1))
    assert sorted(actual) == sorted(NODES)
    assert actual[7] == pytest.approx((-122.25 + 0.5 / 3, 46.25))
    assert (actual[8], actual[9]) == ((-122.1, 46.0), (-122.0, 46.1))


def test_unknown_method_raises_value_error(events, stations):
    with pytest.raises(ValueError, match="Method"):
        locate(events, stations, 3)


def test_usage_ranking_and_extent(events, stations):
    usage = network.station_usage(events, stations)
    counts = {"AAA": 6, "BBB": 6, "CCC": 4, "DDD": 4, "NLA": 1, "NLO": 1}
    assert dict(usage.select("sta", "n_events").collect()) == counts
    with_unused = network.station_usage(events, stations, include_unused=True)
    assert dict(with_unused.select("sta", "n_events").collect()) == counts | {"EEE": 0}
    ranked = [row[2] for row in to_sorted_rows(network.rank_stations(usage))]
    assert ranked == "NLO NLA DDD CCC BBB AAA BBB CCC DDD NLA".split()
    extent = tuple(network.network_extent(usage).first())
    assert extent == pytest.approx((-122.1, 46.1, -123.1, -121.15, 45.25, 47.0))


def test_pandas_centroid_matches_native_centroid(events, stations):
    actual = custom.locate_with(
        build_locator_input(events, stations), custom.station_centroid
    )
    assert_same_rows(actual.toArrow(), locate(events, stations, 1).toArrow())


def test_custom_locator_receives_complete_events_and_may_return_any_number_of_rows(
    spark, stations
):
    sizes = {
        key: size for key, size in enumerate([1, 96, 97, 97, 500, 2, 194, 3], start=1)
    }
    lines = [document(key, BASE_PICKS[:1] * size) for key, size in sizes.items()]

    def count_picks(picks, parameters):
        assert tuple(picks.columns) == LOCATOR_COLUMNS and picks.index[0] == 0
        picks["longitude"] = float(len(picks))
        rows = picks.head(len(picks) % parameters["modulus"]).assign(Method=9)
        return rows[["Method", "latitude", "longitude", "event_id"]]

    def assert_input_unmodified(picks, parameters):
        assert (picks["longitude"] == -122).all()

    picks = build_locator_input(parse_event_lines(spark, lines), stations)
    actual = custom.locate_with(
        picks, count_picks, assert_input_unmodified, parameters={"modulus": 3}
    )
    assert to_sorted_rows(actual) == [
        (key, n, 46.0, 9) for key, n in sizes.items() for _ in range(n % 3)
    ]


@pytest.mark.parametrize(
    ("locator", "complaint"),
    [
        (lambda picks, parameters: [(1, -122.0, 46.0)], "does not fit"),
        (lambda picks, parameters: [(1.0, -122.0, 46.0, 1)], "does not fit"),
        (lambda picks, parameters: [(1, "west", 46.0, 1)], "does not fit"),
        (lambda picks, parameters: pd.DataFrame({"x": [1]}), "returned the columns"),
        (lambda picks, parameters: parameters["nodes"].fill(0), "read-only"),
    ],
)
def test_invalid_locator_fails_the_job(events, stations, locator, complaint):
    picks = build_locator_input(events, stations)
    with pytest.raises(PythonException, match=complaint):
        custom.locate_with(picks, locator, parameters={"nodes": np.ones(3)}).collect()
