"""Decode UW2 pick files into events, with column expressions only and no shuffle.

Each file describes one event. The first character of a line identifies its record type::

    AF198005181532 11.43 46N1244 122W1129  1.51* 5.7  3/004      fixed-width header
    .AAA.EHZ (P P U 13.20 0 0.02 -0.05) (D 45.0)                 a channel and its packets
    C EVENT ID 10123456                                          a comment, here with the event id

A packet whose first token is ``P`` is a pick: phase, first motion, seconds after the header's
minute, quality, uncertainty and residual.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    exists,
    flatten,
    get,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    try_make_timestamp,
    unix_seconds,
    when,
)

from tremorline.functions.columns import all_not_null, evaluate_once
from tremorline.functions.numbers import read_integer, read_number
from tremorline.schemas import EVENT_COLUMNS

# Fixed-width header fields as (one-based start position, width).
HEADER_LAYOUT = {
    "event_type": (2, 1),
    "year": (3, 4),
    "month": (7, 2),
    "day": (9, 2),
    "hour": (11, 2),
    "minute": (13, 2),
    "seconds": (16, 2),
    "fraction": (19, 2),
    "latitude_degrees": (22, 2),
    "latitude_hemisphere": (24, 1),
    "latitude_minutes": (25, 4),
    "longitude_degrees": (30, 3),
    "longitude_hemisphere": (33, 1),
    "longitude_minutes": (34, 4),
    "depth": (39, 5),
    "magnitude": (45, 4),
    "n_sta": (49, 3),
    "n_phase": (53, 3),
}

# Defaults for numeric fields that cannot be parsed.
DEFAULT_DEPTH = 0.0
DEFAULT_MAGNITUDE = 0.0
DEFAULT_UNCERTAINTY = 0.3
DEFAULT_RESIDUAL = 0.5

_NAME = r"\s*+([^.()]*[^.()\s])"
_STATION_AND_CHANNEL = rf"\A\.{_NAME}\s*+\.{_NAME}"
_PICK_PACKET = r"\(\s*+(P(?![^\s()])[^()]*+)"


@dataclass(frozen=True)
class HeaderRules:
    """Header parsing options. The defaults match the existing archives.

    Attributes:
        fraction_divisor: Divisor for the origin time's two fractional-second digits. Existing
            archives read ``11.43`` as 11.043; pass 100 for true hundredths.
        time_zone: Time zone of the header timestamp.
        hemispheres: Whether to honour the N/S and E/W letters instead of assuming north-west.
    """

    fraction_divisor: int = 1000
    time_zone: str = "UTC"
    hemispheres: bool = False


def decode_pickfiles(files: DataFrame, rules: HeaderRules = HeaderRules()) -> DataFrame:
    """Parse ``file_text`` into event columns, with a rejection ``reason`` for invalid files.

    Malformed content never raises, and only invalid files keep their text. Split the result with
    :func:`select_valid_files` and :func:`select_invalid_files`.
    """
    lines = col("_lines")
    comment_tokens = col("_comments")
    id_lines = F.filter(
        comment_tokens, lambda line: (size(line) == 4) & (get(line, 1) == "EVENT")
    )
    parsed = (
        files.withColumn("_lines", split("file_text", r"\r?\n"))
        .withColumns(
            {
                "_headers": _filter_by_prefix(lines, "A"),
                "_pick_lines": _filter_by_prefix(lines, "."),
                "_comments": transform(_filter_by_prefix(lines, "C"), _split_words),
            }
        )
        .withColumns(
            {
                "_header": get("_headers", 0),
                "_ids": transform(
                    id_lines, lambda line: read_integer(line[3], "bigint")
                ),
                "_picks": flatten(transform("_pick_lines", _parse_pick_line)),
            }
        )
        .withColumn("_minute", _header_minute(rules))
        .withColumns(_header_values(rules))
    )
    observations = when(size("_pick_lines") > 0, transform("_picks", _to_observation))
    output_exprs = {name: col(name) for name in EVENT_COLUMNS} | {
        "event_id": try_element_at("_ids", lit(-1)),
        "observations": observations,
        "reason": _rejection_reason(),
    }
    return (
        evaluate_once(parsed, **output_exprs)
        .select(*files.columns, *output_exprs)
        .withColumn("file_text", when(col("reason").isNotNull(), col("file_text")))
    )


def select_valid_files(decoded: DataFrame) -> DataFrame:
    """Return successfully decoded events, keeping all file columns except the raw text."""
    return decoded.filter(col("reason").isNull()).drop("file_text", "reason")


def select_invalid_files(decoded: DataFrame) -> DataFrame:
    """Return ``file_path``, ``reason`` and ``file_text`` for files that could not be decoded."""
    return decoded.filter(col("reason").isNotNull()).select(
        "file_path", "reason", "file_text"
    )


def flatten_picks(events: DataFrame) -> DataFrame:
    """Explode :func:`select_valid_files` into one row per pick, numbered from 1 in file order."""
    picks = events.select(
        "file_path", "event_id", posexplode("observations").alias("at", "pick")
    )
    pick_no = (col("at") + 1).alias("pick_no")
    return picks.select("file_path", pick_no, "event_id", "pick.*").drop("obs_type")


def _filter_by_prefix(lines: Column, prefix: str) -> Column:
    return F.filter(lines, lambda line: line.startswith(prefix))


def _split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(r"\S+"), 0)


def _header_field(name: str) -> Column:
    return substring("_header", *HEADER_LAYOUT[name])


def _header_minute(rules: HeaderRules) -> Column:
    parts = [
        _header_field(name).try_cast("int")
        for name in ("year", "month", "day", "hour", "minute")
    ]
    minute = try_make_timestamp(*parts, lit(0), lit(rules.time_zone))
    return when(
        col("_header").rlike(r"(?s)\A..(?!0000)[0-9]{12}"), unix_seconds(minute)
    )


def _header_values(rules: HeaderRules) -> dict[str, Column]:
    def parse_coordinate(
        axis: str, default_sign: int, opposite_hemisphere: str
    ) -> Column:
        minutes = read_number(_header_field(f"{axis}_minutes")) / 100
        degrees = default_sign * (
            read_integer(_header_field(f"{axis}_degrees")) + minutes / 60
        )
        if not rules.hemispheres:
            return degrees
        return degrees * when(
            _header_field(f"{axis}_hemisphere") == opposite_hemisphere, -1
        ).otherwise(1)

    fraction = read_integer(_header_field("fraction")) / rules.fraction_divisor
    return {
        "event_type": _header_field("event_type"),
        "ref_time": col("_minute") + read_integer(_header_field("seconds")) + fraction,
        "latitude": parse_coordinate("latitude", 1, "S"),
        "longitude": parse_coordinate("longitude", -1, "E"),
        "depth": read_number(btrim(_header_field("depth"), lit("*")), DEFAULT_DEPTH),
        "magnitude": read_number(_header_field("magnitude"), DEFAULT_MAGNITUDE),
        "n_sta": read_integer(_header_field("n_sta")),
        "n_phase": read_integer(_header_field("n_phase")),
    }


def _parse_pick_line(line: Column) -> Column:
    packets = transform(regexp_extract_all(line, lit(_PICK_PACKET), 1), _split_words)
    return transform(
        packets,
        lambda tokens: struct(
            regexp_extract(line, _STATION_AND_CHANNEL, 1).alias("station"),
            regexp_extract(line, _STATION_AND_CHANNEL, 2).alias("channel"),
            read_number(get(tokens, 3)).alias("seconds"),
            read_integer(get(tokens, 4), "bigint").alias("quality"),
            tokens.alias("words"),
        ),
    )


def _to_observation(pick: Column) -> Column:
    return struct(
        pick.station.alias("station"),
        pick.channel.alias("channel"),
        lit("Phase").alias("obs_type"),
        get(pick.words, 1).alias("phase"),
        get(pick.words, 2).alias("first_motion"),
        (col("_minute") + pick.seconds).alias("arrival_time"),
        pick.quality.try_cast("int").alias("pick_quality"),
        read_number(get(pick.words, 5), DEFAULT_UNCERTAINTY).alias("uncertainty"),
        read_number(get(pick.words, 6), DEFAULT_RESIDUAL).alias("residual"),
    )


def _rejection_reason() -> Column:
    header_and_pick_lines = F.filter(
        "_lines", lambda line: line.startswith("A") | line.startswith(".")
    )
    missing_station_or_channel = exists(
        "_pick_lines", lambda line: ~line.rlike(_STATION_AND_CHANNEL)
    )
    has_invalid_packet = exists(
        "_picks",
        lambda pick: (size(pick.words) < 7)
        | pick.seconds.isNull()
        | pick.quality.isNull(),
    )
    return (
        when(size("_headers") == 0, "no_header")
        .when(size("_headers") > 1, "many_headers")
        .when(
            ~all_not_null("ref_time", "latitude", "longitude", "n_sta", "n_phase"),
            "bad_header",
        )
        .when(get(header_and_pick_lines, 0).startswith("."), "pick_before_header")
        .when(missing_station_or_channel | has_invalid_packet, "bad_pick")
        .when(
            (size("_ids") == 0) | exists("_ids", lambda event_id: event_id.isNull()),
            "bad_id",
        )
    )
