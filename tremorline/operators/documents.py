"""Parse and serialise the JSON event documents that the parser writes and the archive stores."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    json_object_keys,
    lit,
    struct,
    transform,
    try_parse_json,
    when,
)

from tremorline.functions.columns import evaluate_once, length_or_zero
from tremorline.functions.numbers import read_integer, read_number, write_number

_FieldMapping = Mapping[str, tuple[str, Callable[[Column], Column] | None]]

# Maps each column name to its JSON key and value parser (None for string fields).
HEADER_KEYS: _FieldMapping = {
    "event_type": ("Type", None),
    "ref_time": ("RefTime", read_number),
    "latitude": ("Latitude", read_number),
    "longitude": ("Longitude", read_number),
    "depth": ("Depth", read_number),
    "magnitude": ("Magnitude", read_number),
    "n_sta": ("N_sta", read_integer),
    "n_phase": ("N_phase", read_integer),
}
OBSERVATION_KEYS: _FieldMapping = {
    "station": ("Station", None),
    "channel": ("Channel", None),
    "obs_type": ("Type", None),
    "phase": ("Phase", None),
    "first_motion": ("First_motion", None),
    "arrival_time": ("Arrival_time", read_number),
    "pick_quality": ("Pick_quality", read_integer),
    "uncertainty": ("Uncertainty", read_number),
    "residual": ("Residual", read_number),
}
# Times are written without an exponent: origin times as strings, arrival times as JSON numbers.
_WRITERS = {
    "ref_time": write_number,
    "arrival_time": lambda t: try_parse_json(write_number(t)),
}
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "doubtful",
}


def parse_documents(
    df: DataFrame,
    text_column: str = "json_line",
    header: Iterable[str] = tuple(HEADER_KEYS),
    picks: Iterable[str] = tuple(OBSERVATION_KEYS),
    count_picks: bool = False,
) -> DataFrame:
    """Parse JSON text, adding ``event_id``, the requested columns and a rejection ``reason``.

    A valid event is exactly one JSON object with an unquoted integer ``Event_id``, and has a null
    ``reason``. Other numbers may be quoted; an unparseable one becomes null without affecting the
    remaining fields. Parsing is the main cost of most archive jobs, so request only the ``header``
    and ``picks`` fields you need. If ``picks`` is empty, the ``observations`` column is omitted.
    ``count_picks`` adds the number of observations as ``n_picks``, which does not require parsing
    any pick fields.
    """
    header = {name: HEADER_KEYS[name] for name in header}
    picks = {name: OBSERVATION_KEYS[name] for name in picks}
    fields = ["Event_id bigint", *_string_field_ddl(header)]
    if picks or count_picks:
        fields.append(
            f"Observations array<struct<{', '.join(_string_field_ddl(picks))}>>"
        )

    # Spark's parser ignores trailing content after the first value. Wrap the text to detect it:
    # the parser only reaches the "ended" key if nothing follows the document.
    wrapped = concat(lit('{"document":'), col(text_column), lit(',"ended":true}'))
    schema = f"document struct<{', '.join(fields)}>, ended boolean, doubtful string"
    parsed = evaluate_once(df, _json=from_json(wrapped, schema, _PARSER_OPTIONS))

    document = col("_json.document")
    corrupt_record = col("_json.doubtful")
    columns = [document["Event_id"].alias("event_id"), *_parse_fields(document, header)]
    if picks:
        observations = transform(
            document["Observations"], lambda pick: struct(*_parse_fields(pick, picks))
        )
        columns.append(observations.alias("observations"))
    if count_picks:
        columns.append(length_or_zero(document["Observations"]).alias("n_picks"))
    # The parser recovers from type mismatches, but also from some syntax errors, so the few
    # records it flags as corrupt get a second, syntax-only check.
    is_malformed = (
        corrupt_record.isNotNull() & json_object_keys(corrupt_record).isNull()
    )
    is_invalid = col("_json.ended").isNull() | document.isNull() | is_malformed
    reason = when(is_invalid, "not_a_document").when(
        document["Event_id"].isNull(), "bad_id"
    )
    return parsed.select(*df.columns, *columns, reason.alias("reason"))


def reject_where(parsed: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Set the rejection ``reason`` on rows matching ``condition``, unless one is already set."""
    return parsed.withColumn("reason", coalesce("reason", when(condition, reason)))


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the valid events from the output of :func:`parse_documents`."""
    return parsed.filter(col("reason").isNull()).drop("reason")


def select_rejected(parsed: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns and ``reason`` from the rejected rows."""
    return parsed.filter(col("reason").isNotNull()).select(*columns, "reason")


def parse_archive_events(
    lines: DataFrame,
    header: Iterable[str] = tuple(HEADER_KEYS),
    picks: Iterable[str] = tuple(OBSERVATION_KEYS),
) -> DataFrame:
    """Parse one event per archive line, skipping invalid lines."""
    return accepted(parse_documents(lines, "json_line", header, picks))


def to_documents(events: DataFrame) -> DataFrame:
    """Convert events to the document schema, ready for ``write.json``."""
    observations = transform(
        "observations",
        lambda pick: struct(*_serialise_fields(pick.getField, OBSERVATION_KEYS)),
    )
    return events.select(
        col("event_id").alias("Event_id"),
        *_serialise_fields(col, HEADER_KEYS),
        observations.alias("Observations"),
    )


def _string_field_ddl(fields: _FieldMapping) -> list[str]:
    return [f"{key} string" for key, _ in fields.values()]


def _parse_fields(record: Column, fields: _FieldMapping) -> list[Column]:
    return [
        (parser(record[key]) if parser else record[key]).alias(name)
        for name, (key, parser) in fields.items()
    ]


def _serialise_fields(
    get_field: Callable[[str], Column], fields: _FieldMapping
) -> list[Column]:
    return [
        (
            _WRITERS[name](get_field(name)) if name in _WRITERS else get_field(name)
        ).alias(key)
        for name, (key, _) in fields.items()
    ]
