"""Tests for pick file decoding. All files are synthetic, and many are deliberately malformed."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import HEADER, PICK_LINES, index_by_key, frame, make_pickfile
from tremorline.operators.pickfiles import HeaderRules, decode_pickfiles

MINUTE = 327511920

INVALID_PICKFILES = {
    "empty": ("", "no_header"),
    "lower-case header": (make_pickfile(header=HEADER.lower()), "no_header"),
    "two headers": (make_pickfile(lines=[HEADER]), "many_headers"),
    "cut header": (make_pickfile(header=HEADER[:14]), "bad_header"),
    "month 13": (
        make_pickfile(header=HEADER.replace("198005", "198013")),
        "bad_header",
    ),
    "hour 24": (make_pickfile(header=HEADER.replace("1532", "2400")), "bad_header"),
    "year 0": (make_pickfile(header=HEADER.replace("1980", "0000")), "bad_header"),
    "blank in date": (
        make_pickfile(header=HEADER.replace("0518", " 518")),
        "bad_header",
    ),
    "fractional count": (
        make_pickfile(header=HEADER.replace("004", "4.0")),
        "bad_header",
    ),
    "pick first": (f"{PICK_LINES[0]}\n{make_pickfile()}", "pick_before_header"),
    "no channel": (make_pickfile(lines=[".AAA (P P U 13.20 0 0.02 0.1)"]), "bad_pick"),
    "no station": (make_pickfile(lines=["..EHZ (D 1.0)"]), "bad_pick"),
    "short packet": (
        make_pickfile(lines=[".AAA.EHZ (P P U 13.20 0 0.02)"]),
        "bad_pick",
    ),
    "unreadable seconds": (
        make_pickfile(lines=[".AAA.EHZ (P P U nan 0 0.02 0.1)"]),
        "bad_pick",
    ),
    "fractional quality": (
        make_pickfile(lines=[".AAA.EHZ (P P U 13.20 1.5 0.02 0.1)"]),
        "bad_pick",
    ),
    "no id": (HEADER, "bad_id"),
    "five-word id line": (make_pickfile("7 withdrawn"), "bad_id"),
    "earlier id unreadable": (f"C EVENT ID pending\n{make_pickfile()}", "bad_id"),
    "several faults": (f".AAA\n{HEADER[:14]}", "bad_header"),
}

VALID_PICKFILES = {
    "plain": make_pickfile(),
    "crlf": make_pickfile().replace("\n", "\r\n"),
    "stars": make_pickfile(header=HEADER.replace(" 1.51* 5.7", "*****     ")),
    "south-east": make_pickfile(header=HEADER.replace("N", "S").replace("W", "E")),
    "no channels": make_pickfile(lines=[]),
    "no picks": make_pickfile(lines=[".AAA.EHZ (D 45.0)"]),
    "two ids": make_pickfile() + "C EVENT ID 7",
    "long": make_pickfile(
        lines=["C " + "(x " * 50_000, ".AAA.EHZ" + " (P P U 1 0 _ _)" * 3000]
    ),
}


def decode(spark, texts, rules=HeaderRules()):
    files_df = frame(spark, list(texts.items()), "file_path string, file_text string")
    return index_by_key(decode_pickfiles(files_df, rules), "file_path")


@pytest.fixture(scope="module")
def decoded(spark):
    return decode(
        spark,
        VALID_PICKFILES | {case: text for case, (text, _) in INVALID_PICKFILES.items()},
    )


def test_parses_fixed_width_header(decoded):
    event = decoded["plain"]
    assert (event.event_id, event.event_type, event.n_sta, event.n_phase) == (
        10123456,
        "F",
        3,
        4,
    )
    assert event.ref_time == MINUTE + 11.043
    assert (event.latitude, event.longitude) == pytest.approx(
        (46.207333, -122.188167), abs=1e-6
    )
    assert (event.depth, event.magnitude) == (1.51, 5.7)


def test_preserves_pick_order_and_offsets_times_from_header_minute(decoded):
    assert list(map(tuple, decoded["plain"].observations)) == [
        ("AAA", "EHZ", "Phase", "P", "U", MINUTE + 13.2, 0, 0.02, -0.05),
        ("AAA", "EHZ", "Phase", "S", "_", MINUTE + 14.9, 2, 0.3, 0.5),
        ("BBB", "EHZ", "Phase", "P", "D", MINUTE + 15.05, 1, 0.05, 0.11),
        ("CCC", "BHZ", "Phase", "P", "_", MINUTE + 61.75, 3, 0.2, 0.5),
    ]


def test_accepts_valid_format_variants(decoded):
    assert all(decoded[case].reason is None for case in VALID_PICKFILES)
    assert decoded["crlf"][1:] == decoded["plain"][1:] == decoded["south-east"][1:]
    assert (decoded["stars"].depth, decoded["stars"].magnitude) == (0.0, 0.0)
    assert decoded["no channels"].observations is None
    assert decoded["no picks"].observations == []
    assert decoded["two ids"].event_id == 7
    assert len(decoded["long"].observations) == 3000


@pytest.mark.parametrize("case", INVALID_PICKFILES)
def test_malformed_file_keeps_raw_text_and_reports_first_error(decoded, case):
    assert (decoded[case].file_text, decoded[case].reason) == INVALID_PICKFILES[case]


def test_header_rules_correct_fractional_seconds_time_zone_and_hemispheres(spark):
    rules = HeaderRules(
        fraction_divisor=100, time_zone="America/Los_Angeles", hemispheres=True
    )
    events = decode(spark, VALID_PICKFILES, rules)
    assert events["plain"].ref_time == MINUTE + 7 * 3600 + 11.43
    assert events["south-east"].latitude == -events["plain"].latitude < 0
    assert events["south-east"].longitude == -events["plain"].longitude > 0


_EDITS = st.tuples(
    st.integers(0, len(make_pickfile())), st.integers(0, 9), st.text(max_size=9)
)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(edits=st.lists(_EDITS, min_size=40, max_size=40))
def test_decoding_does_not_raise_on_fuzzed_input(spark, edits):
    text = make_pickfile()
    texts = {
        str(i): text[:pos] + new + text[pos + length :]
        for i, (pos, length, new) in enumerate(edits)
    }
    for event in decode(spark, texts).values():
        assert event.reason or None not in (
            event.event_id,
            event.ref_time,
            event.latitude,
        )
