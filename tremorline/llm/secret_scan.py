"""Find and redact credentials, with built-in functions only and without a shuffle.

Patterns catch secrets of a known shape. Shannon entropy catches the rest: a window slides over each
long run of a character class, and a run is a secret if any window of it looks random. Each step
changes two character counts and corrects the entropy for those two alone.
"""

import math
import operator
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat,
    element_at,
    get,
    greatest,
    instr,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tremorline.llm.expressions import cut, let, prefix_scan


@dataclass(frozen=True)
class Pattern:
    """A Java regular expression. ``group``, which must end the match, is the secret."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """A run of ``alphabet`` is a secret if ``window`` characters of it reach ``min_bits`` each."""

    alphabet: str
    window: int
    min_bits: float


# A value assigned to a telling name, an access key id, and a long hexadecimal key.
PATTERNS = (
    Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Pattern("access", "AKIA[A-Z0-9]{12,}"),
    Pattern("hex", "[0-9a-f]{32,}"),
)

# Random windows average 4.0 bits a character in Base64, 3.5 in hexadecimal, 3.8 in Base32 or in
# one case with digits, and 3.7 in letters of one case. Base32 lies within capitals and digits.
CLASSES = (
    CharacterClass(
        string.ascii_letters + string.digits + "+/_-", window=20, min_bits=3.75
    ),
    CharacterClass(string.hexdigits, window=24, min_bits=3.0),
    CharacterClass(string.ascii_uppercase + string.digits, window=20, min_bits=3.3),
    CharacterClass(string.ascii_lowercase + string.digits, window=20, min_bits=3.4),
    CharacterClass(string.ascii_lowercase, window=20, min_bits=3.3),
)

# A long compound word is as varied as random letters, so spelling tells them apart: an unbroken run
# in one case is no word if it has a pair of letters that words avoid, or eight consonants in a row.
_UNPRONOUNCEABLE_REGEX = (
    r"(?=(?:[a-z0-9]+|[A-Z0-9]+)$).*?"
    r"(?i:q[a-km-tv-z]|[jv][bcfghjkmpqvwxz]|[bcfghjkmpvwz][qx]|[cfghmpwxyz]j|x[gkrz]"
    r"|[^aeiouy0-9]{8})"
)

# Runs that are varied but harmless: words, names, paths and numbers (no letter follows a digit, no
# two capitals follow a small letter); UUIDs; alphabets; and stand-ins from documentation.
ALLOW_LIST = (
    rf"^(?!.*(?:[0-9][A-Za-z]|[a-z][A-Z]{{2}}))(?!{_UNPRONOUNCEABLE_REGEX})",
    r"^[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"(?i:abcdefgh|01234567)",
    r"(?i:example|placeholder|changeme)",
)

ENTROPY_KIND = "entropy"

# Entropy is summed in whole millionths of a bit, so that no rounding error builds up along a run.
_UNITS_PER_BIT = 10**6

_LengthFunction = Callable[[Column], Column]


@dataclass(frozen=True)
class ScanRules:
    """What counts as a secret. The allow-list suppresses entropy findings, never patterns."""

    patterns: Sequence[Pattern] = PATTERNS
    classes: Sequence[CharacterClass] = CLASSES
    allow_list: Sequence[str] = ALLOW_LIST


DEFAULT_RULES = ScanRules()


def find_secrets(
    docs: DataFrame, rules: ScanRules = DEFAULT_RULES, whole_matches: bool = False
) -> DataFrame:
    """Add ``secrets``, an array of ``kind, start, end`` in code points from 0, end exclusive.

    Each pattern is matched leftmost and without overlap, and short secrets are dropped afterwards.
    Spans of different kinds may overlap; they are ordered by start, then as the rules list them.
    A null or empty text has none. Every row is scanned on its own, repeated or not.

    A span covers the secret alone. With ``whole_matches`` it covers all that its pattern matched,
    such as the name that a value is assigned to.
    """
    text = coalesce("text", lit(""))
    return docs.withColumn(
        "secrets", _detect_secrets(text, rules, F.length, whole_matches)
    )


def redact_secrets(
    docs: DataFrame, rules: ScanRules = DEFAULT_RULES, marker: str = "[REDACTED]"
) -> DataFrame:
    """Replace what :func:`find_secrets` finds by ``marker``, once for spans that touch or overlap.

    All rows and columns stay. Null texts and texts without secrets are unchanged. Where a text
    changes, so does its ``n_chars``, if there is such a column.
    """
    text = col("row.text")
    redacted = let(
        _detect_secrets(text, rules, octet_length),
        lambda spans: when(size(spans) > 0, _replace_spans(text, spans, marker)),
    )
    row = col("row").withField("text", coalesce("redacted", text))
    if "n_chars" in docs.columns:
        length = F.length("redacted").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", coalesce(length, "row.n_chars"))
    scanned = docs.select(struct("*").alias("row")).withColumn("redacted", redacted)
    return scanned.select(row.alias("row")).select("row.*")


def peak_entropy(run: Column, characters: CharacterClass) -> Column:
    """The greatest entropy, in bits a character, of any window of a run of the class.

    With counts c in a window of w, the entropy is ``log2(w) - sum(c * log2(c)) / w``. The window
    starts out full of a filler symbol, which the first w characters push out.
    """
    window = characters.window
    filler = len(characters.alphabet)
    weights = [
        round(c * math.log2(max(c, 1)) * _UNITS_PER_BIT) for c in range(window + 1)
    ]
    weight = lit(weights).cast("array<bigint>")

    def state(counts: Column, total: Column, least: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), least.alias("least")
        )

    def recount(
        before: Column, symbol: Column, change: int, whole_window: Column
    ) -> Column:
        counts = before["counts"]
        count = before["counts"][symbol]
        total = before["total"] - weight[count] + weight[count + change]
        return state(
            concat(
                F.slice(counts, 1, symbol),
                array(count + change),
                F.slice(counts, symbol + 2, filler),
            ),
            total,
            when(whole_window, F.least(total, before["least"])).otherwise(
                before["least"]
            ),
        )

    def least_total(symbols: Column) -> Column:
        def slide(before: Column, at: Column) -> Column:
            leaving = when(at >= window, symbols[at - window]).otherwise(filler)
            return let(
                recount(before, leaving, -1, lit(False)),
                lambda between: recount(between, symbols[at], 1, at >= window - 1),
            )

        start = state(lit([0] * filler + [window]), weight[window], weight[window])
        return aggregate(sequence(lit(0), size(symbols) - 1), start, slide)["least"]

    symbols = transform(
        split(run, ""), lambda c: instr(lit(characters.alphabet), c) - 1
    )
    return math.log2(window) - let(symbols, least_total) / float(
        window * _UNITS_PER_BIT
    )


def _detect_secrets(
    text: Column,
    rules: ScanRules,
    measure: _LengthFunction,
    whole_matches: bool = False,
) -> Column:
    covered = "whole" if whole_matches else "value"
    kinds = lit([*(pattern.kind for pattern in rules.patterns), ENTROPY_KIND])

    def spans(matches: Column, kind: int) -> Column:
        return transform(
            matches,
            lambda match: struct(
                (match["end"] - measure(match[covered])).alias("start"),
                lit(kind).alias("kind"),
                match["end"].alias("end"),
            ),
        )

    found = [
        spans(_find_pattern_matches(text, p, measure), kind)
        for kind, p in enumerate(rules.patterns)
    ]
    found += [
        spans(
            _find_high_entropy_runs(text, characters, rules.allow_list, measure),
            len(rules.patterns),
        )
        for characters in rules.classes
    ]
    return transform(
        _deduplicate_sorted(sort_array(concat(*found))),
        lambda each: struct(
            kinds[each["kind"]].alias("kind"),
            each["start"].alias("start"),
            each["end"].alias("end"),
        ),
    )


def _deduplicate_sorted(ordered: Column) -> Column:
    """Like ``array_distinct``, which compares all pairs of structs, but for a sorted array."""
    return let(
        ordered, lambda a: F.filter(a, lambda x, i: ~x.eqNullSafe(get(a, i - 1)))
    )


def _find_pattern_matches(
    text: Column, pattern: Pattern, measure: _LengthFunction
) -> Column:
    secrets = _extract_matches(text, pattern.regex, pattern.group, measure)
    return F.filter(
        secrets, lambda match: F.length(match["value"]) >= pattern.min_length
    )


def _find_high_entropy_runs(
    text: Column,
    characters: CharacterClass,
    allow_list: Sequence[str],
    measure: _LengthFunction,
) -> Column:
    allowed = "|".join(f"(?:{entry})" for entry in allow_list) or "(?!)"
    runs = _extract_matches(
        text, f"[{re.escape(characters.alphabet)}]{{{characters.window},}}", 0, measure
    )
    return F.filter(
        runs,
        lambda run: ~run["value"].rlike(allowed)
        & (peak_entropy(run["value"], characters) >= characters.min_bits),
    )


def _extract_matches(
    text: Column, regex: str, group: int, measure: _LengthFunction
) -> Column:
    """``whole, value, end`` of every match. Ends are running sums over matches and their gaps."""

    def located(found: Column) -> Column:
        before = F.slice(split(text, regex), 1, size(found))
        steps = zip_with(
            before, found, lambda gap, match: measure(gap) + measure(match)
        )
        values = regexp_extract_all(text, lit(regex), group) if group else found
        return arrays_zip(
            found.alias("whole"),
            values.alias("value"),
            prefix_scan(steps, operator.add).alias("end"),
        )

    return let(
        regexp_extract_all(text, lit(regex), 0),
        lambda found: when(size(found) > 0, located(found)).otherwise(array()),
    )


def _replace_spans(text: Column, spans: Column, marker: str) -> Column:
    """Spans are in bytes here, because bytes can be cut without walking through the text."""

    def pieces(data: Column, reach: Column) -> Column:
        def up_to(start: Column, i: Column) -> Column:
            done = coalesce(get(reach, i - 1), lit(0))
            clean = cut(data, done, start).cast("string")
            return when((i == 0) | (start > done), concat(clean, lit(marker)))

        tail = cut(data, element_at(reach, -1), F.length(data)).cast("string")
        return concat(array_join(transform(spans["start"], up_to), ""), tail)

    reach = prefix_scan(spans["end"], greatest)
    return let(
        text.cast("binary"), lambda data: let(reach, lambda ends: pieces(data, ends))
    )
