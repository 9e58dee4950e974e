"""Query tests on small synthetic datasets with hand-computed or known expected results."""

import math
from datetime import date, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    ORIGIN_TIME,
    START,
    arrow_table,
    offset_to_lon_lat,
    document,
    make_message,
    make_observation,
    make_pickfile,
    quake,
)
from tremorline.queries.index import all_queries
from tremorline.sources.tables import TABLE_SCHEMAS

DAY = 86_400
BATCH = 19800101
ID = BATCH * 10**8

# Station offsets in km east and north of (-122, 46). The colocated stations share one position,
# so their picks fit every grid node equally well.
CROSS_STATIONS = {"N": (0, 30), "E": (30, 0), "S": (0, -30), "W": (-30, 0)}
NETWORK = CROSS_STATIONS | {"C": (3, 4), "F": (24, 18), "G": (-36, 48)}
COLOCATED_STATIONS = {f"T{n}": (0, 100) for n in range(4)}
STATION_OFFSETS = NETWORK | COLOCATED_STATIONS


def make_synthetic_picks(
    source, codes=NETWORK, shift=0.0, speed=6.0, depth=0.0, phase="P"
):
    return [
        (
            code,
            phase,
            math.hypot(math.dist(source, STATION_OFFSETS[code]), depth) / speed + shift,
        )
        for code in codes
    ]


def late(picks, **delays):
    return [(code, phase, time + delays.get(code, 0.0)) for code, phase, time in picks]


def make_constant_time_picks(*codes):
    return [(code, "P", 5.0) for code in codes]


def at(event_id, longitude, latitude, **overrides):
    return quake(event_id, [], longitude=longitude, latitude=latitude, **overrides)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, **tables):
        tables.setdefault(
            "stations",
            [(c, *offset_to_lon_lat(*km), 0.0) for c, km in STATION_OFFSETS.items()],
        )
        for table, schema in TABLE_SCHEMAS.items():
            rows = arrow_table(tables.get(table, []), schema)
            pq.write_table(rows, tmp_path / f"{table}.parquet")
        result = all_queries()[name](spark, str(tmp_path)).toArrow()
        result = result.sort_by(
            [(column, "ascending") for column in result.column_names]
        )
        return [tuple(row.values()) for row in result.to_pylist()]

    return run_query


def approx_rows(*rows):
    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-9, abs=1e-6)
            if isinstance(value, float)
            else value
        )

    return [tuple(map(approx_if_float, row)) for row in rows]


def test_batch_audit_distinguishes_duplicates_from_conflicts(run):
    texts = [document(ID + 1)] * 2 + [
        document(ID + 2),
        document(ID + 2, []),
        document(-5),
        "junk",
    ]
    lines = [*((BATCH, text) for text in texts), (19800201, document(ID + 10**8 + 3))]
    actual = run("archive_batch_audit", archive_lines=lines)
    assert actual == [(BATCH, 4, 2, 1, 1, 0), (BATCH + 1, 1, 1, 2, 0, 1)]


def test_residual_outliers_are_flagged_relative_to_median(run):
    picks = [("N", "P", 5.0), ("?", "P", 1.0), ("C", "S", 5 / 3.5 + 1), ("E", "P", 7.6)]
    assert run(
        "pick_residuals", quakes=[quake(1, [*picks, ("W", "P", 3.6)])]
    ) == approx_rows(
        (1, 1, "N", "P", 30.0, 0.0, False),
        (1, 3, "C", "S", 5.0, 1.0, False),
        (1, 4, "E", "P", 30.0, 2.6, True),
        (1, 5, "W", "P", 30.0, -1.4, False),
    )


def test_quality_calibration_aggregates_errors_by_quality_code(run):
    picks = [
        make_observation(code, "P", ORIGIN_TIME + 5 + error, pick_quality=error // 5)
        for code, error in zip(CROSS_STATIONS, (0, 1, 2, 5))
    ]
    quakes = [quake(1, observations=picks), quake(2, observations=picks[1:])]
    actual = run("pick_quality_calibration", quakes=quakes)
    assert actual == approx_rows(("P", 0, 3, 0.1, 0.5, 1.3), ("P", 1, 1, 0.1, 3.5, 3.5))


def test_clock_drift_includes_sparse_month_in_baseline_but_not_output(run):
    errors_by_day = {0: [0, 0, 0.1], 31: [1, 1, 1], 61: [0]}
    quakes = [
        quake(
            day,
            [("N", "P", 5 + e) for e in errors],
            ref_time=START.timestamp() + day * DAY,
        )
        for day, errors in errors_by_day.items()
    ]
    assert run("station_clock_drift", quakes=quakes) == approx_rows(
        ("N", date(2001, 3, 1), 3, 0.0, 0.1, False),
        ("N", date(2001, 4, 1), 3, 1.0, 0.1, True),
    )


def test_travel_time_quantiles_interpolate_and_keep_negative_times(run):
    picks = [
        ("C", "P", -1.0),
        ("C", "P", 1.0),
        ("C", "P", 6.0),
        ("C", "S", 2.0),
        ("C", "p", 9.0),
    ]
    actual = run("travel_time_curve", quakes=[quake(1, picks)])
    assert actual == approx_rows(
        ("P", 0, 3, 5.0, -0.6, 1.0, 5.0), ("S", 0, 1, 5.0, 2.0, 2.0, 2.0)
    )


def test_velocity_ratio_and_origin_time_use_first_arrivals(run):
    def make_p_and_s_picks(times):
        return [
            (c, w, t * k)
            for c, t in zip("XYZ", times)
            for w, k in (("P", 1), ("S", 1.75))
        ]

    ignored_picks = [("X", "P", 3.0), ("V", "P", 5.0), ("V", "S", 5.0)]
    quakes = [
        quake(1, make_p_and_s_picks([2, 4, 8]) + ignored_picks),
        quake(2, make_p_and_s_picks([2, 2, 2])),
    ]
    assert run("velocity_ratio", quakes=quakes) == approx_rows((1, 3, 1.75, 2.0))


def test_station_audit_returns_first_matching_status(run):
    stations = [
        ("A", 1.0, 1.0),
        ("B", 1.0, None),
        ("C", 1.0, 1.0),
        ("C", 1.0, 2.0),
        ("E", 1.0, 1.0),
    ]
    quakes = [
        quake(1, make_constant_time_picks("A", "A", " a", None)),
        quake(2, make_constant_time_picks("A")),
    ]
    assert run(
        "station_audit", quakes=quakes, stations=stations + [("D", 1.0, 1.0)] * 2
    ) == [
        (" a", "unlisted", 0, 0, 1, 1, "A"),
        ("A", "ok", 1, 1, 3, 2, None),
        ("B", "no_position", 1, 0, 0, 0, None),
        ("C", "conflict", 2, 2, 0, 0, None),
        ("D", "repeated", 2, 1, 0, 0, None),
        ("E", "unused", 1, 1, 0, 0, None),
    ]


def test_station_pairs_keeps_top_five_and_breaks_ties_by_code(run):
    quakes = [
        quake(1, make_constant_time_picks(*"ABCDEFGG")),
        quake(2, make_constant_time_picks("A", "G")),
    ]
    actual = [row[1:] for row in run("station_pairs", quakes=quakes) if row[0] == "A"]
    assert actual == [
        (1, "G", 2, 1.0),
        *((n, code, 1, 0.5) for n, code in enumerate("BCDE", 2)),
    ]


def test_detection_rate_counts_only_nearby_quakes(run):
    quakes = [
        quake(1, make_constant_time_picks("N", "N", "G"), magnitude=3.0),
        quake(2, [], magnitude=0.0),
    ]
    actual = {row[0]: row[1:] for row in run("station_detection_rate", quakes=quakes)}
    expected = [(2, 1, 0.5, None), (2, 0, 0.0, 3.0), (0, 0, None, None)]
    assert [actual[code] for code in "NEG"] == expected


def test_azimuthal_gap_wraps_around(run):
    quakes = [
        quake(1, make_constant_time_picks("C", "E", "W", "N")),
        quake(2, make_constant_time_picks("T2", "T1")),
        quake(3, []),
    ]
    actual = run("azimuthal_gap", quakes=quakes)
    assert actual == approx_rows((1, 4, 180.0, 5.0, "C"), (2, 2, 360.0, 100.0, "T1"))


CORRECTIONS = {
    "stations": [("A", 0.0, 0.0), ("B", 2.0, 2.0), ("D", 5.0, 5.0), ("D", 5.0, 5.0)],
    "station_lines": [
        ("2", 1, "A,4,6"),
        ("1", 9, "A,9,9"),
        ("2", 2, "A,4,600"),
        ("1", 1, "B,2,2"),
        ("1", 2, "C,1,1,7"),
    ],
}


def test_relocates_only_quakes_with_moved_or_new_stations(run):
    quakes = [
        quake(n, make_constant_time_picks(*codes))
        for n, codes in enumerate(["AB", "BD", "C"])
    ]
    actual = run("relocate_after_station_changes", quakes=quakes, **CORRECTIONS)
    assert actual == [(0, 1, 1.0, 1.0, 3.0, 4.0), (2, 1, None, None, 1.0, 1.0)]


def test_station_merge_reports_upsert_actions(run):
    assert run("merge_station_lists", **CORRECTIONS) == [
        ("A", 4.0, 6.0, None, "updated"),
        ("B", 2.0, 2.0, None, "updated"),
        ("C", 1.0, 1.0, 7.0, "inserted"),
        *[("D", 5.0, 5.0, None, "kept")] * 2,
    ]


def test_catalog_merge_reports_upsert_actions(run):
    files = [
        (str(n), make_pickfile(n), START + timedelta(days))
        for n, days in ((1, 1), (2, 0), (4, -9))
    ]
    actual = run(
        "merge_pickfiles_into_catalog", pickfiles=files, quakes=[*map(quake, (1, 2, 3))]
    )
    expected = [("updated", 5.7), ("kept", 1.5), ("kept", 1.5), ("inserted", 5.7)]
    assert [(row[1], row[4]) for row in actual] == expected


def test_compaction_deduplicates_by_latest_month_then_max_line(run):
    versions = [(BATCH, 49.0), (19800201, 47.0), (19800201, 48.0), (19800201, 47.0)]
    lines = [
        (month, document(ID + 1, Latitude=latitude)) for month, latitude in versions
    ]
    actual = run("compact_archive", archive_lines=lines)
    assert actual == [(ID + 1, BATCH, BATCH, 4, 48.0, -122.0, 4, ORIGIN_TIME + 4.8)]


def test_outage_requires_gap_over_one_week_and_excludes_boundary_quakes(run):
    feed = [
        make_message(n, None, "A", time)
        for n, time in enumerate([0, 7 * DAY, 14 * DAY + 1])
    ]
    times = [7 * DAY, 7 * DAY + 0.001, 10 * DAY, 14 * DAY + 1]
    quakes = [
        quake(n, ref_time=START.timestamp() + time) for n, time in enumerate(times)
    ]
    actual = run(
        "station_outages", pick_feed=feed, quakes=[*quakes, quake(9, ref_time=None)]
    )
    assert actual == [("A", START + timedelta(7), START + timedelta(14, 1), 2)]


def test_feed_events_are_assembled_in_order_of_arrival_then_id(run):
    feed = [
        make_message(3, 1, "A", 2),
        make_message(2, 1, "B", 2),
        *[make_message(9, 1, "A", 1)] * 2,
    ]
    feed += [make_message(4, 1, None, 0), make_message(5, 2, "A", 0)]
    actual = run(
        "assemble_feed_events", pick_feed=feed, quakes=[quake(1, latitude=None)]
    )
    assert actual == [
        (1, ORIGIN_TIME, None, -122.0, 2, 3, START.timestamp() + 1, "A,B,A")
    ]


def test_agreement_compares_latest_feed_pick_with_first_catalog_pick(run):
    picks = [("A", "P", 1.0), ("A", "P", 2.0), ("B", "S", 1.0)]
    quakes = [quake(n, picks, ref_time=START.timestamp()) for n in (1, 2)]
    feed = [
        make_message(1, 1, "A", 1.25, 9.0),
        make_message(2, 1, "A", 1.0),
        make_message(3, 2, "A", 1.251),
    ]
    feed += [make_message(4, 2, "B", 1.0), make_message(5, 7, "A", 1.0)]
    assert run("feed_catalog_agreement", pick_feed=feed, quakes=quakes) == [
        ("A", "P", 2, 0, 0, 1, 250.5),
        ("B", "P", 0, 1, 0, 0, None),
        ("B", "S", 0, 0, 2, 0, None),
    ]


def test_catalog_audit_reports_each_issue(run):
    quakes = [
        quake(0, [("A", "P", 0.0), ("A", "p", 1.0)], n_sta=1, n_phase=2),
        quake(1, observations=None, latitude=None),
        quake(2, [("A", "P", -1.0)] * 2, n_sta=2),
        quake(3, make_constant_time_picks(None, None), n_phase=1),
    ]
    assert run("catalog_audit", quakes=quakes) == [
        *((1, issue, 0) for issue in ("no_origin", "no_picks")),
        *(
            (2, issue, 2)
            for issue in ("early_arrival", "repeated_pick", "station_count")
        ),
        *((3, issue, 2) for issue in ("incomplete_pick", "phase_count")),
    ]


def test_map_cells_skip_blasts_and_unknown_values(run):
    cases = [(-1.0, 2.0, None), (0.0, 0.0, " "), (None, 5.0, "x"), (4.0, 9.0, "X")]
    quakes = [
        at(n, -0.125, 0.125, magnitude=magnitude, depth=depth, event_type=event_type)
        for n, (magnitude, depth, event_type) in enumerate(cases)
    ]
    cells = [(1, -1, 0), (10, -2, 1), (100, -13, 12)]
    actual = run("seismicity_map", quakes=quakes)
    assert actual == approx_rows(*((*cell, 3, -1.0, 10**7.6, 3.5) for cell in cells))


def test_smoothing_kernel_is_truncated_at_30_km(run):
    squared_distances = {
        (x, y): (x * x + y * y) * 11.11**2 for x in range(-3, 4) for y in range(-3, 4)
    }
    nodes = [
        (*n, 2, math.exp(-d / 200) / (100 * math.pi))
        for n, d in squared_distances.items()
        if d <= 900
    ]
    assert run(
        "smoothed_seismicity", quakes=[at(1, 0.0, 0.0), at(2, 0.0, 0.0)]
    ) == approx_rows(*nodes)


def test_completeness_breaks_ties_by_lower_magnitude(run):
    magnitudes = [0.96, 2.0] * 10 + [0.5, 0.0, None]
    quakes = [at(n, 0.5, 0.5, magnitude=m) for n, m in enumerate(magnitudes)]
    b_value = math.log10(math.e) / 0.55
    assert run(
        "magnitude_frequency", quakes=[*quakes, at(99, 1.5, 0.5, magnitude=-0.25)]
    ) == approx_rows(
        (0, 0, 21, 1.0, 20, b_value, math.log10(20) + b_value),
        (1, 0, 1, -0.3, 1, None, None),
    )


def test_rate_anomaly_baseline_uses_26_week_lookback(run):
    monday = START.timestamp() + 4 * DAY
    bursts = [(0.0, 0), (0.0, 26), (1.0, 0), (1.0, 27)] * 3
    quakes = [
        at(n, x, 0.0, ref_time=monday + 7 * DAY * week)
        for n, (x, week) in enumerate(bursts)
    ]
    weeks = [(0, date(2001, 3, 5)), (2, date(2001, 3, 5)), (2, date(2001, 9, 10))]
    actual = run("seismicity_rate_anomalies", quakes=quakes)
    assert actual == [(x, 0, week, 3, 0.0, 3.0) for x, week in weeks]


def test_fault_strike_is_defined_for_line_but_not_square_or_point(run):
    line = [(0.0625, 0.0), (0.1875, 0.0)] * 5
    square = [(1 + x, y) for x in (0, 0.125) for y in (0.0, 0.125)] * 3
    quakes = [
        at(n, *coords) for n, coords in enumerate(line + square + [(2.0, 0.0)] * 10)
    ]
    half_width_km = 111.1 / 16
    assert run("fault_orientations", quakes=quakes) == approx_rows(
        (0, 0, 10, 0.125, 0.0, half_width_km, 0.0, 90.0),
        (
            4,
            0,
            12,
            1.0625,
            0.0625,
            half_width_km,
            half_width_km * math.cos(math.radians(0.0625)),
            None,
        ),
    )
