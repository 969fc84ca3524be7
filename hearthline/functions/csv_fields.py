"""Field parsing for CSV records stored in a string column.

Fields are comma-delimited. Quoted fields may contain commas, line breaks and doubled quotes; backslashes and
surrounding whitespace are preserved. The patterns use possessive quantifiers, so they run in linear time.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

from hearthline.functions.columns import ColumnOrName, built_once, column

# Missing-value markers written by spreadsheets and DataFrame libraries.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_QUOTED_RUNS = r'(?:"[^"]*+")*+'
_FIELD_AFTER_COMMA = rf",({_QUOTED_RUNS}[^,]*+)"
_ENCLOSING_QUOTES = r'^"([^"]*+(?:""[^"]*+)*+)"?+'


@built_once
def split_record(record: ColumnOrName) -> Column:
    """Split a CSV record into an array of unquoted fields."""
    record = column(record)
    return when(
        record.contains('"'), transform(_split_raw_fields(record), _unquote)
    ).otherwise(split(record, ","))


def field_count(record: ColumnOrName) -> Column:
    """Count the fields in a CSV record."""
    record = column(record)
    comma_count = octet_length(record) - octet_length(replace(record, lit(",")))
    return when(record.contains('"'), size(_split_raw_fields(record))).otherwise(
        comma_count + 1
    )


def nullify_null_tokens(fields: Column) -> Column:
    """Replace empty strings and null tokens in an array of fields with null."""
    return transform(fields, lambda field: when(~field.isin(*NULL_TOKENS), field))


def strip_carriage_return(record: ColumnOrName) -> Column:
    """Remove the trailing carriage return of a CRLF line ending. A file may mix CRLF and LF endings."""
    record = column(record)
    return when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )


def _split_raw_fields(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(_FIELD_AFTER_COMMA))


def _unquote(field: Column) -> Column:
    inner = regexp_replace(field, _ENCLOSING_QUOTES, "$1")
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
