"""Strict parsing of raw strings into numbers and timestamps. Invalid values become null.

Spark's casts are too lenient on their own: they accept ``12d``, ``0x1p3`` and ``NaN`` as doubles,
and ``2024``, ``3024-01-01`` and zone offsets as timestamps. Input is validated with a regex before each cast.

Each expression references its cast only once. This keeps the generated code for a scan that casts fifteen
columns below the JVM's JIT compilation size limit; exceeding it would halve the scan's speed.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    nanvl,
    regexp_extract_all,
    replace,
    try_to_timestamp,
    when,
    year,
)

from hearthline.functions.columns import ColumnOrName, built_once, column
from hearthline.functions.text import padded, trim_text

# Valid year range, inclusive. It limits every table keyed by month to 7,008 rows.
FIRST_YEAR, LAST_YEAR = 1678, 2261

NUMBER_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_PLAIN_NUMBER_PATTERN = r"-?+\d{1,18}+\.?+\d{0,18}+"
_VALID_YEAR_PATTERN = r"(?:2[01]\d\d|1[7-9]\d\d|16[89]\d|167[89]|22[0-5]\d|226[01])"
_ISO_DATE_PATTERN = _VALID_YEAR_PATTERN + r"-\d\d-\d\d"
_ISO_TIMESTAMP_PATTERN = _ISO_DATE_PATTERN + r"(?:[ T]\d\d:\d\d:\d\d)?+"


def is_finite(number: Column) -> Column:
    """Check whether ``number`` is neither NaN nor infinite. Null input returns null."""
    return F.abs(number) < float("inf")


@built_once
def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal string, with optional surrounding whitespace, sign and exponent, as a finite double."""
    number = _validate_format(
        column(text), _PLAIN_NUMBER_PATTERN, NUMBER_PATTERN
    ).try_cast("double")
    # Modulo infinity leaves finite values unchanged and turns overflowed values into NaN.
    return nanvl(number % float("inf"), lit(None))


@built_once
def parse_currency(text: ColumnOrName) -> Column:
    """Parse like :func:`parse_number`, ignoring dollar signs and commas: ``$1,200`` becomes 1200."""
    return parse_number(replace(replace(column(text), lit("$")), lit(",")))


@built_once
def parse_timestamp(text: ColumnOrName, formats: Sequence[str] = ()) -> Column:
    """Parse a ``yyyy-MM-dd`` string, with optional surrounding whitespace and time of day, as ``timestamp_ntz``.

    ``formats`` are fallback Spark datetime patterns to try in order, such as ``MM/dd/yyyy``.
    """
    candidates = [
        _validate_format(
            column(text), _ISO_DATE_PATTERN, _ISO_TIMESTAMP_PATTERN
        ).try_cast("timestamp_ntz")
    ]
    for pattern in formats:
        parsed = try_to_timestamp(trim_text(text), lit(pattern)).cast("timestamp_ntz")
        candidates.append(when(year(parsed).between(FIRST_YEAR, LAST_YEAR), parsed))
    return coalesce(*candidates)


def _validate_format(text: Column, fast_path_pattern: str, pattern: str) -> Column:
    """Return trimmed ``text`` if it matches ``pattern``, else null. Matches of ``fast_path_pattern`` skip the copy."""
    trimmed = get(regexp_extract_all(text, lit(padded(pattern))), 0)
    return when(text.rlike(rf"^{fast_path_pattern}\z"), text).otherwise(trimmed)
