"""Exact and lenient filters for residential records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from hearthline.functions.columns import flag
from hearthline.functions.text import normalize_text

RESIDENTIAL = "Residential"


def is_residential() -> Column:
    """Return whether the property type is exactly ``Residential``. Used by the preparation pipeline."""
    return col("property_type") == RESIDENTIAL


def is_residential_lenient() -> Column:
    """Return whether the property type is residential, ignoring case and surrounding whitespace. Used for profiling."""
    return flag(normalize_text("property_type") == RESIDENTIAL.lower())


def residential(records: DataFrame) -> DataFrame:
    """Filter to records matching :func:`is_residential`. The predicate can be pushed down to a Parquet scan."""
    return records.filter(is_residential())
