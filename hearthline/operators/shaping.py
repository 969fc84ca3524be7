"""Column checks, typing, unions and the building blocks of one-pass reports."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, inline, lit, posexplode, struct, when

from hearthline.errors import MissingColumnsError
from hearthline.functions.columns import any_flag, built_once, column
from hearthline.functions.parsing import (
    is_finite,
    parse_currency,
    parse_number,
    parse_timestamp,
)
from hearthline.schema import DATE_COLUMNS, NUMBER_COLUMNS, RATE


def require_columns(
    frame: DataFrame, names: Iterable[str], what: str = "The input"
) -> None:
    """Fail before any job starts, naming all of ``names`` that ``frame`` lacks."""
    present = set(frame.columns)
    if missing := [name for name in names if name not in present]:
        raise MissingColumnsError(f"{what} lacks: {', '.join(missing)}")


def cast_columns(
    records: DataFrame,
    dates: Iterable[str] = DATE_COLUMNS,
    numbers: Iterable[str] = (*NUMBER_COLUMNS, RATE),
    *,
    currency: bool = False,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Read those of ``dates`` and ``numbers`` that ``records`` has as timestamps and finite doubles.

    Unreadable values become null. With ``currency``, ``$1,200`` counts as a number. Columns that already
    have their type cost next to nothing, so every stage can call this on whatever it is given.
    """
    dtypes = dict(records.dtypes)
    typed = {
        name: _as_timestamp(name, dtypes[name], tuple(date_formats))
        for name in dates
        if name in dtypes
    }
    typed |= {
        name: _as_number(name, dtypes[name], currency)
        for name in numbers
        if name in dtypes
    }
    return records.withColumns(typed)


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """``rows.where(condition)``, for a condition on columns that were costly to compute, such as parsed text.

    Catalyst moves a plain filter below that work by copying it, once per mention of a column, although no
    scan can use such a filter. It cannot do that to a generated column, so here the work is done once.
    """
    return (
        rows.withColumn("_kept", explode(array(condition)))
        .filter("_kept")
        .drop("_kept")
    )


def filter_not_null(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """The rows that have a value in all of ``names``, filtered as by :func:`where_computed`."""
    return filter_without_pushdown(
        rows, ~any_flag(column(name).isNull() for name in names)
    )


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """All rows of ``frames``, repeats included. Columns align by name and are null where absent."""
    return reduce(
        lambda first, second: first.unionByName(second, allowMissingColumns=True),
        frames,
    )


def select_or_null(records: DataFrame, names: Iterable[str]) -> DataFrame:
    """The columns ``names`` in that order, as null text where no extract delivered them."""
    present = set(records.columns)
    absent = lit(None).cast("string")
    return records.select(
        *[column(name) if name in present else absent.alias(name) for name in names]
    )


def build_report(frame: DataFrame, rows: Sequence[Mapping[str, Any]]) -> DataFrame:
    """Lay out each row of ``frame`` as the given ``rows``, whose cells are expressions or plain values.

    If the cells are aggregates, the report covers all of ``frame``, even an empty one, in a single pass.
    """
    structs = [
        struct(*[lit(cell).alias(name) for name, cell in row.items()]) for row in rows
    ]
    return frame.select(array(*structs).alias("rows")).select(inline("rows"))


def cells(
    frame: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """One row per value of the columns ``names``: ``keep``, the column's ``index`` in ``names``, ``value``.

    One expression on ``value`` then serves a table of any width.
    """
    return frame.select(
        *keep, posexplode(array(*map(column, names))).alias("index", "value")
    )


@built_once
def _as_timestamp(name: str, dtype: str, formats: tuple[str, ...]) -> Column:
    return (
        parse_timestamp(name, formats)
        if dtype == "string"
        else column(name).cast("timestamp_ntz")
    )


@built_once
def _as_number(name: str, dtype: str, currency: bool) -> Column:
    if dtype == "string":
        return parse_currency(name) if currency else parse_number(name)
    number = column(name).cast("double")
    return when(is_finite(number), number)
