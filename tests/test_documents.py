"""Tests for event document I/O. The JSON is synthetic and often intentionally malformed."""

import json
import math

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rand

from tests.builders import index_by_key, document, frame, quake, to_sorted_rows
from tremorline import schemas
from tremorline.functions.numbers import (
    read_integer,
    read_number,
    write_number,
    format_number_padded,
)
from tremorline.operators.archive import count_batches
from tremorline.operators.documents import parse_documents, to_documents
from tremorline.operators.templates import fill_templates, to_templates
from tremorline.sources.documents import read_documents, write_documents


def _is_event(text: str) -> bool:
    try:
        parsed = json.loads(text)
    except ValueError:
        return False
    return isinstance(parsed, dict) and type(parsed.get("Event_id")) is int


def test_accepts_only_valid_json_objects_with_integer_id(spark):
    valid_json = document(7, Extra={"nested": [1, {"Event_id": 8}]})
    texts = {valid_json, valid_json + "}", valid_json + ","}
    for i in range(len(valid_json)):
        texts |= {
            valid_json[:i],
            valid_json[i:],
            valid_json[:i] + valid_json[i + 1 :],
            valid_json[:i] + valid_json,
        }
        texts |= {valid_json[:i] + char + valid_json[i:] for char in '}]{[",x\\'}
    lines_df = frame(spark, [(text,) for text in texts], "json_line string")
    for fields in ({}, {"header": (), "picks": ()}):
        parsed = parse_documents(lines_df, **fields).filter("reason IS NULL").collect()
        assert {row.json_line for row in parsed} == set(filter(_is_event, texts))


def test_invalid_value_does_not_affect_other_fields(spark):
    picks = [("AAA", "P", "*****"), ("BBB", "P", 12), (None, "P", "1.5e1")]
    text = document(
        7, picks, RefTime="unknown", Depth={"km": 3}, Magnitude="2.5", N_sta=1.5
    )
    event = parse_documents(frame(spark, [(text,)], "json_line string")).first()
    assert (event.ref_time, event.depth, event.n_sta) == (None, None, None)
    assert (event.latitude, event.magnitude) == (46.0, 2.5)
    actual = [(pick.station, pick.arrival_time) for pick in event.observations]
    assert actual == [("AAA", None), ("BBB", 12.0), (None, 15.0)]


def test_events_round_trip_with_only_origin_time_quoted(spark, tmp_path):
    rows = [quake(1), quake(2, []), quake(3, observations=None), {"event_id": 4}]
    events_df = frame(spark, rows, schemas.EVENT)
    write_documents(to_documents(events_df), str(tmp_path))
    written_df = read_documents(spark, str(tmp_path))
    assert to_sorted_rows(
        parse_documents(written_df, "json_text").select(*events_df.columns)
    ) == to_sorted_rows(events_df)
    first_doc = min(
        (json.loads(row.json_text) for row in written_df.collect()),
        key=lambda d: d["Event_id"],
    )
    assert first_doc["RefTime"] == "327511920"
    assert first_doc["Observations"][0]["Arrival_time"] == 327511926.47


def test_numbers_round_trip_exactly(spark):
    values_df = spark.range(20_000).select(
        ((rand(1) - 0.5) * F.pow(10, col("id") % 20)).alias("x")
    )
    assert values_df.filter(
        ~read_number(write_number(col("x"))).eqNullSafe(col("x"))
    ).isEmpty()


def test_filled_templates_match_original_documents(spark):
    edge_case_picks = [('"},\\', None, None), ("é]", "P", "1e-7")]
    texts = [
        document(1),
        document(2, []),
        document(3, edge_case_picks, Extra={"Event_id": [8, {"Observations": []}]}),
        json.dumps(json.loads(document(4, Observations=[None, {}])), indent="\t"),
        document(5, Observations="lost"),
        ' {"Event_id" : 6 } ',
    ]
    templates_df = to_templates(
        frame(spark, [(text,) for text in texts], "json_text string")
    )
    filled_docs = [
        json.loads(row.json_line) for row in fill_templates(templates_df).collect()
    ]
    assert sorted(map(repr, filled_docs)) == sorted(
        repr(json.loads(text)) for text in texts
    )
    assert templates_df.filter("reason IS NOT NULL").isEmpty()


def test_rejects_documents_that_cannot_be_templated(spark):
    texts = [
        r'{"Event\u005fid": 1}',
        '{"Event_id": 2, "Deep": ' + "[" * 70 + "1, 2" + "]" * 70 + "}",
    ]
    templates_df = to_templates(
        frame(spark, [(text,) for text in texts], "json_text string")
    )
    assert to_sorted_rows(templates_df.select("reason")) == [("unusual_json",)] * 2


def test_parses_only_valid_numeric_strings(spark):
    valid_numbers = {" +7 ": 7.0, "-1.5e2": -150.0, ".5": 0.5, "5.": 5.0, "007": 7.0}
    invalid_numbers = [
        "",
        "NaN",
        "Infinity",
        "1e999",
        "9" * 400 + ".0",
        "1d",
        "0x1p2",
        "٣",
        "1 2",
        "1\n",
    ]
    texts_df = frame(
        spark, [(text,) for text in [*valid_numbers, *invalid_numbers]], "text string"
    )
    text = col("text")
    rows = index_by_key(
        texts_df.select(
            text, read_number(text).alias("x"), read_integer(text).alias("n")
        ),
        "text",
    )
    assert {
        key: row.x for key, row in rows.items() if row.x is not None
    } == valid_numbers
    assert {key: row.n for key, row in rows.items() if row.n is not None} == {
        " +7 ": 7,
        "007": 7,
    }


def test_padded_times_have_eight_decimals_and_round_trip_exactly(spark):
    x = col("x")
    boundary_values = [
        math.nextafter(bound, toward)
        for bound in (1e8, 1e9 - 1, 1e9, 1e10 - 1)
        for toward in (0, 1e11)
    ]
    random_value = (rand(1) - 0.2) * F.pow(10, col("id") % 20)
    values_df = spark.range(100_000).select(random_value.alias("x"))
    values_df = values_df.union(
        frame(spark, [(v,) for v in (*boundary_values, 1e8, 1e9, None)], "x double")
    )
    assert values_df.filter(
        ~read_number(format_number_padded(x)).eqNullSafe(x)
    ).isEmpty()
    formatted_df = spark.range(1).select(
        *(format_number_padded(lit(t)) for t in (9e8 + 0.25, 1e9, 1.5))
    )
    assert tuple(formatted_df.first()) == (
        "900000000.25000000",
        "1000000000.00000000",
        "1.5",
    )


def test_counts_batches_without_parsing_pick_fields(spark, capsys):
    observation_cases = (
        [],
        [None, {}],
        [{"Phase": [1]}, {"Other": {"Phase": "P"}}],
        [1, {}],
        "lost",
        {},
        None,
    )
    texts = [
        document(n * 10**8, Observations=picks)
        for n, picks in enumerate(observation_cases)
    ]
    texts += [document(9 * 10**8), document(10**9)[:-3], '{"Event_id": 1}']
    lines_df = frame(
        spark, [(1, text) for text in texts], "archive_month int, json_line string"
    )
    events = parse_documents(lines_df).filter("reason IS NULL").collect()
    expected = {
        event.event_id // 10**8: len(event.observations or []) for event in events
    }
    counts_df = count_batches(lines_df)
    assert dict(counts_df.select("batch", "n_picks").collect()) == expected
    assert expected[1] == expected[2] == 2
    counts_df.explain()
    assert "lambda" not in capsys.readouterr().out
