"""Synthetic edge-case rows for every landing table. Many are deliberately malformed."""

from datetime import timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import (
    BASE_PICKS,
    HEADER,
    ORIGIN_TIME,
    START,
    STATIONS,
    document,
    make_message,
    make_observation,
    make_pickfile,
    quake,
)

BATCH_ID = 1980010100000000
DAY = 86_400


def write_edge_case_tables(source_dir: str, output_dir: Path) -> None:
    """Copy the landing tables to ``output_dir``, appending the edge-case rows to each."""
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        records = [
            r if isinstance(r, dict) else dict(zip(table.column_names, r)) for r in rows
        ]
        combined = pa.concat_tables(
            [table, pa.Table.from_pylist(records, table.schema)]
        )
        pq.write_table(combined, output_dir / f"{name}.parquet")


_FIVE_PICKS = [*BASE_PICKS, ("EEE", "P", 22.9)]

_PICKFILES = {
    "../outside": make_pickfile(1),
    "_hidden/.file": make_pickfile(1, lines=()),
    "/rooted: odd [name]*%41+é": make_pickfile(2).replace("\n", "\r\n"),
    "raw": make_pickfile(3, lines=[".AAA.EHZ (D 45.0)"]),
    "long/"
    + "n"
    * 400: make_pickfile(
        "+4", lines=[". AAA . EHZ\t(  P  Pn  U  -3  1  1e-1  nan extra)"]
    ),
    "big-id": make_pickfile(123456789012),
    "negative-id": make_pickfile(-5),
    "huge-id": make_pickfile(2**63),
    "empty": "",
    "blank": " \n\n",
    "february-30": make_pickfile(6, header=HEADER.replace("19800518", "19800230")),
    "exponent-minutes": make_pickfile(7, header=HEADER.replace("1244", " 1e3")),
    "suffixed-seconds": make_pickfile(8, lines=[".AAA.EHZ (P P U 13d 0 0.02 0.1)"]),
    "bare-packet": make_pickfile(9, lines=[".AAA.EHZ (P)"]),
    "lower-case": make_pickfile(10, lines=[".AAA.EHZ (p P U) (PX 1)"])
    + "a second header\n",
    "same-time-as-catalog": make_pickfile(11),
}

_DOCUMENTS = [
    document(BATCH_ID + 1),
    *[document(BATCH_ID + 2, _FIVE_PICKS)] * 40,
    *(document(BATCH_ID + 2, [("AAA", "P", 6.0 + n / 50)]) for n in range(40)),
    document(BATCH_ID + 3, Latitude=46.01),
    document(BATCH_ID + 3, [], Latitude=45.99),
    document(BATCH_ID + 3, [("EEE", "P", 1.0)], RefTime="unknown"),
    document(BATCH_ID + 4, [*BASE_PICKS, ("NLO", "P", 7.0)]),
    document(BATCH_ID + 5, [*BASE_PICKS, ("NLA", "P", 7.0), ("NAN", "P", 7.0)]),
    document(BATCH_ID + 6, [*BASE_PICKS, ("EEE", "P", "1e999")]),
    document(BATCH_ID + 7, [("BBB", "S", 10.2), (None, "P", 1.0), ("aaa", None, None)]),
    document(BATCH_ID + 8, Latitude=" 46.0 ", Depth=nan, Magnitude=[1]),
    document(BATCH_ID + 9, Observations=None),
    document(BATCH_ID + 10, Observations="none"),
    document(BATCH_ID + 11, [('Q,"R ', "P", 3.0), ("Ø", "P", 4.0)]),
    document(BATCH_ID + 10**8 + 1),
    document(-BATCH_ID),
    document(7),
    document(str(BATCH_ID)),
    document(1.5),
    document(2**63),
    document(None),
    document(BATCH_ID + 12) + " trailing junk",
    document(BATCH_ID + 13) * 2,
    f"[{document(BATCH_ID + 14)}]",
    document(BATCH_ID + 15).replace('"', "'"),
    f"  {document(BATCH_ID + 16)}\r",
    "",
    "{}",
    "17",
]

_QUAKES = [
    quake(11),
    *(quake(20 + n, _FIVE_PICKS) for n in range(12)),
    *(
        quake(40 + n, ref_time=ORIGIN_TIME + (n + 1) * (DAY - 1), magnitude=1.25)
        for n in range(3)
    ),
    quake(43, ref_time=ORIGIN_TIME + 3 * (DAY - 1) + DAY, magnitude=-0.05),
    quake(50, ref_time=nan),
    quake(51, latitude=inf, depth=nan, magnitude=nan),
    quake(52, observations=None, n_sta=0, n_phase=1),
    quake(53, [], event_type=None, magnitude=0.0),
    quake(
        54,
        observations=[
            None,
            make_observation("AAA", "P", nan),
            make_observation(None, None, None),
        ],
    ),
    quake(
        55,
        [*_FIVE_PICKS, *_FIVE_PICKS, ("AAA", "S", 11.1), ("NAN", "P", 3.0)],
        latitude=46.02,
    ),
    quake(
        56, [("AAA", "P", 1.0), ("BBB", "P", 7.0)], longitude=-122.25, latitude=46.25
    ),
    quake(
        57, [(code, phase, 2.0 + (phase == "S")) for code in "XYZ" for phase in "PS"]
    ),
    quake(
        58,
        observations=[
            make_observation(code, phase, ORIGIN_TIME + time, uncertainty=uncertainty)
            for (code, phase, time), uncertainty in zip(
                _FIVE_PICKS, [None, 0.0, nan, -1.0, 2.0]
            )
        ],
    ),
    *(
        quake(63 + n, [("FAR", "P", 1.0)], longitude=lon, latitude=n / 999, ref_time=n)
        for n, lon in zip(range(-3, 3), [179.999, -179.999] * 3)
    ),
    quake(
        70,
        ref_time=START.timestamp(),
        magnitude=7.5,
        loaded_at=START + timedelta(hours=24),
    ),
    quake(-71, ref_time=START.timestamp() + 8 * DAY, event_type="x"),
]

_MESSAGES = [
    *(
        make_message(n, 70, code, 10.0, 60.0)
        for n, code in enumerate(["AAA", "BBB", "CCC", "DDD"] * 2)
    ),
    *[make_message(10, 70, "AAA", 0.0, 0.0)] * 5,
    make_message(11, 70, "AAA", 0.0, -0.001),
    make_message(12, 70, "BBB", 0.0, 25 * 3600.0, phase="S"),
    make_message(13, 70, "BBB", 0.0, 25 * 3600.001, phase="S"),
    make_message(14, 70, "EEE", 0.0, arrived_at=None, uncertainty=nan),
    make_message(15, 0, None, 0.0),
    make_message(16, -71, "AAA ", 8.0 * DAY, phase=None),
    *(
        make_message(20 + n, None, "QUIET", days * DAY)
        for n, days in enumerate([0, 8, 15, 22.001, 400])
    ),
    *(
        make_message(30 + n, None, code, 19.999)
        for n, code in enumerate(["BBB", 'Q,"R ', "Ø", "TWO"])
    ),
]

EDGE_CASE_ROWS = {
    "pickfiles": [(path, text, START) for path, text in _PICKFILES.items()],
    "event_docs": [
        ("a/1.json", document(1)),
        ("b/1.json", document(1, BASE_PICKS[:1])),
        ("_0", document(0, [("AAA", "P", "*****"), ("BBB", "P", None)])),
        ("last", document(99_999_999).replace(", ", ",\n")),
        ("beyond", document(100_000_000)),
        ("negative", document(-1)),
        ("only-id", '{"Event_id": 5}'),
        ("empty", ""),
        ("cut", document(6)[:-1]),
    ],
    "archive_lines": [
        *((19800101, line) for line in _DOCUMENTS),
        (19800201, document(BATCH_ID + 1, BASE_PICKS[:3])),
    ],
    "stations": [
        *STATIONS,
        STATIONS[0],
        ("NAN", nan, inf, nan),
        (None, -122.0, 46.0, None),
        (None, None, None, None),
        ('Q,"R ', -121.5, 46.5, 1e-5),
        ("Ø", -121.4, 46.4, 0.0),
        ("TWO", -121.9, 46.9, 0.0),
        ("TWO", -121.1, 46.1, 0.0),
    ],
    "station_lines": [
        ("lists/odd.csv", line_number, line)
        for line_number, line in enumerate(
            [
                "AAA,-122.25,46.25,0",
                "BBB,-121.75,46.25,9",
                "NLA,-122.5,46.4",
                "FAR,180,-90,Infinity",
                "CCC,180.001,0,0",
                '"A,B",1.,.5,0x10',
                '"",1,1,1',
                "#DDD,1d,2f,3",
                ",,,",
                "   ",
                "\t",
                "X",
            ],
            start=1,
        )
    ],
    "quakes": _QUAKES,
    "pick_feed": _MESSAGES,
    "stored_locations": [
        *[(1982020100000007, -122.0, 46.0, 1)] * 100,
        (1982020100000007, nan, 46.0, 0),
        (1982020100000007, -122.1, 46.1, 2),
        (1982020200000000, -122.0, None, 2),
        (1982020200000001, -122.0, 46.0, 2),
        (1982020100000008, -122.0, 46.0, 3),
        (-1982020100000008, -122.0, 46.0, 0),
        (5, -122.0, 46.0, 1),
        (2**63 - 1, -122.0, 46.0, 1),
        (BATCH_ID + 1, 0.0, 0.0, 1),
        (BATCH_ID + 1, 1.0, 1.0, 1),
    ],
}
