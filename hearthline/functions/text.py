"""Trimming, normalisation and labelling of raw strings."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_extract, when

from hearthline.functions.columns import ColumnOrName, built_once, column


@built_once
def trim_text(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's built-in ``trim`` removes only spaces."""
    return regexp_extract(column(text), r"(?sU)^\s*+(.*\S)?", 1)


def padded(pattern: str) -> str:
    """Build an anchored regex that captures ``pattern`` as group 1 and allows surrounding whitespace."""
    return rf"^\p{{IsWhite_Space}}*+({pattern})\p{{IsWhite_Space}}*+\z"


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase ``text`` for comparisons that ignore case and surrounding whitespace."""
    return lower(trim_text(text))


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def label_missing(text: ColumnOrName) -> Column:
    """Trim ``text`` for use as a report label, with ``(missing)`` for null and ``(blank)`` for blank strings."""
    trimmed = trim_text(text)
    return (
        when(column(text).isNull(), "(missing)")
        .when(trimmed == "", "(blank)")
        .otherwise(trimmed)
    )
