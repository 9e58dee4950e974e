"""Build JSON templates from event documents, with placeholders for the fields a copy may change.

These are the event id, the observations array and each arrival time. Everything else is kept as
raw text, which preserves unknown keys, unparseable values, key order and number formatting.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    concat,
    concat_ws,
    exists,
    instr,
    length,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    transform,
    trim,
    try_element_at,
    when,
    zip_with,
)

from tremorline.functions.columns import evaluate_once
from tremorline.functions.numbers import format_number_padded
from tremorline.operators.documents import parse_documents, reject_where

TEMPLATE_COLUMNS = ("event_id", "frame", "observations")
_PICK_FIELDS = ("station", "obs_type", "arrival_time")

# These control characters cannot appear unescaped in JSON, so they are safe placeholders.
_VALUE_SLOT, _LIST_SLOT = "\x01", "\x02"
_MAX_NESTING_DEPTH = 64
_JSON_STRING_REGEX = r'"(?:[^"\\]++|\\.)*+"'


def to_templates(files: DataFrame, text_column: str = "json_text") -> DataFrame:
    """Add the :data:`TEMPLATE_COLUMNS`, and a ``reason`` for documents that cannot be templated.

    Templates can be perturbed like events and rendered with :func:`fill_templates`. A document is
    rejected as ``unusual_json`` if it nests values more than 64 levels deep or uses escape
    sequences in one of the three templated keys.
    """
    parsed = parse_documents(files, text_column, header=(), picks=_PICK_FIELDS)
    single_line = regexp_replace(text_column, r"[\r\n\t]\s*", "")
    with_members = evaluate_once(
        parsed, _members=_split_json_members(when(col("reason").isNull(), single_line))
    )

    has_observations = col("observations").isNotNull()
    frame = _build_json_object(
        transform(
            "_members",
            lambda member: when(
                _has_key(member, "Event_id"), f'"Event_id":{_VALUE_SLOT}'
            )
            .when(
                _has_key(member, "Observations") & has_observations,
                f'"Observations":[{_LIST_SLOT}]',
            )
            .otherwise(member),
        )
    )
    observations_member = try_element_at(
        F.filter("_members", lambda m: _has_key(m, "Observations")), lit(-1)
    )
    raw_picks = _split_json_members(
        substr(observations_member, instr(observations_member, "["))
    )
    templates = evaluate_once(
        with_members,
        frame=frame,
        observations=zip_with("observations", raw_picks, _pick),
    )

    def is_missing_placeholder(pick: Column) -> Column:
        has_time = pick.source_time.isNotNull()
        return pick.text.isNull() | (has_time & (size(pick.pieces) == 1))

    is_unsupported = (
        ~col("frame").contains(_VALUE_SLOT)
        | exists("observations", is_missing_placeholder)
        | (length(_build_json_object(col("_members"))) != length(trim(single_line)))
    )
    fragments = transform(
        split("frame", _LIST_SLOT), lambda part: split(part, _VALUE_SLOT)
    )
    return (
        reject_where(templates, is_unsupported, "unusual_json")
        .drop("_members")
        .withColumn("frame", fragments)
    )


def fill_templates(templates: DataFrame) -> DataFrame:
    """Render each template as a ``json_line``, writing changed arrival times as quoted numbers."""

    def render_pick(pick: Column) -> Column:
        updated_text = _fill_slots(pick.pieces, format_number_padded(pick.arrival_time))
        return when(pick.arrival_time != pick.source_time, updated_text).otherwise(
            pick.text
        )

    picks = concat_ws(",", transform("observations", render_pick))
    with_id = transform(
        "frame", lambda part: _fill_slots(part, col("event_id").cast("string"))
    )
    return templates.select(_fill_slots(with_id, picks).alias("json_line"))


def _fill_slots(fragments: Column, value: Column) -> Column:
    """Join ``fragments`` with ``value``. Unlike ``replace``, this takes one copy and no search."""
    return call_function("concat_ws", value, fragments)


def _pick(typed: Column, text: Column) -> Column:
    placeholder = f'"Arrival_time":"{_VALUE_SLOT}"'
    members = transform(
        _split_json_members(text),
        lambda m: when(_has_key(m, "Arrival_time"), placeholder).otherwise(m),
    )
    return struct(
        *(typed[name].alias(name) for name in _PICK_FIELDS),
        typed.arrival_time.alias("source_time"),
        text.alias("text"),
        split(_build_json_object(members), _VALUE_SLOT).alias("pieces"),
    )


def _split_json_members(container: Column) -> Column:
    """Split a valid JSON object or array on its top-level commas, returning the raw members."""
    nested_regex = "(?!)"
    for _ in range(_MAX_NESTING_DEPTH):
        nested_regex = (
            rf'[\[{{](?:[^"\[\]{{}}]++|{_JSON_STRING_REGEX}|{nested_regex})*+[\]}}]'
        )
    member_regex = (
        rf'(?=\s*+[^\s\]}}])(?:[^"\[\]{{}},]++|{_JSON_STRING_REGEX}|{nested_regex})++'
    )
    return regexp_extract_all(substr(trim(container), lit(2)), lit(member_regex), 0)


def _has_key(member: Column, key: str) -> Column:
    return ltrim(member).startswith(f'"{key}"')


def _build_json_object(members: Column) -> Column:
    return concat(lit("{"), array_join(members, ","), lit("}"))
