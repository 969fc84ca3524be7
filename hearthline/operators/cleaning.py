"""Data quality flags, validation rules and reports for sales with typed date and numeric columns.

Sales with inconsistent dates or suspect coordinates are flagged but kept. Sales with invalid numeric values are
dropped. Nulls do not violate these rules, so a real sale is never dropped because of an empty field.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    size,
    struct,
    when,
)

from hearthline.functions.arithmetic import percent
from hearthline.functions.columns import any_flag, built_once, column, flag
from hearthline.functions.coordinates import CALIFORNIA, BoundingBox, usable_coordinates
from hearthline.functions.parsing import parse_number
from hearthline.operators.residential import residential
from hearthline.operators.shaping import (
    build_report,
    filter_without_pushdown,
    cast_columns,
)
from hearthline.schema import (
    CONTACT_COLUMNS,
    DATE_COLUMNS,
    NUMBER_COLUMNS,
    RATE,
    RATE_MONTH,
    data_columns,
)


class ValidityRule(NamedTuple):
    """Rule that marks a sale invalid if ``compare(field, limit)`` is true. ``label`` identifies it in reports."""

    label: str
    field: str
    compare: Callable[[Column, float], Column]
    limit: float = 0

    def broken(self, value: Column | None = None) -> Column:
        """Return whether ``value`` (by default the typed ``field`` column) violates the rule. Never null."""
        return flag(
            self.compare(col(self.field) if value is None else value, self.limit)
        )


# Downstream consumers of the cleaning summary depend on these labels.
VALIDITY_RULES = (
    ValidityRule("ClosePrice <= 0", "close_price", operator.le),
    ValidityRule("LivingArea <= 0", "living_area", operator.le),
    ValidityRule("DaysOnMarket < 0", "days_on_market", operator.lt),
    ValidityRule("BedroomsTotal < 0", "bedrooms_total", operator.lt),
    ValidityRule("BathroomsTotalInteger < 0", "bathrooms_total_integer", operator.lt),
)
ANY_RULE_LABEL = "Any invalid numeric rule (rows removed)"

TIMELINE_FLAGS = (
    "listing_after_close_flag",
    "purchase_after_close_flag",
    "negative_timeline_flag",
)
COORDINATE_FLAGS = (
    "missing_coordinates_flag",
    "zero_coordinates_flag",
    "positive_longitude_flag",
    "implausible_coordinates_flag",
    "invalid_coordinates_flag",
)
FLAG_REPORTS = {
    "date_consistency": TIMELINE_FLAGS,
    "geographic_quality": COORDINATE_FLAGS,
}
TYPED_COLUMNS = (*DATE_COLUMNS, *NUMBER_COLUMNS, RATE)


def with_timeline_flags(sales: DataFrame) -> DataFrame:
    """Add the :data:`TIMELINE_FLAGS`, which mark listing, contract and close dates that are out of order."""
    listing_date, contract_date, close_date = map(
        col, ("listing_contract_date", "purchase_contract_date", "close_date")
    )
    checks = (
        listing_date > close_date,
        contract_date > close_date,
        (listing_date > least(contract_date, close_date))
        | (contract_date > close_date),
    )
    return sales.withColumns(dict(zip(TIMELINE_FLAGS, map(flag, checks), strict=True)))


def with_coordinate_flags(
    sales: DataFrame, region: BoundingBox = CALIFORNIA
) -> DataFrame:
    """Add the :data:`COORDINATE_FLAGS`. Coordinates are flagged as implausible only if both are non-null."""
    latitude = col("latitude")
    longitude = col("longitude")
    is_missing = latitude.isNull() | longitude.isNull()
    checks = [
        is_missing,
        (latitude == 0) | (longitude == 0),
        longitude > 0,
        ~is_missing & ~usable_coordinates(region),
    ]
    return sales.withColumns(
        dict(zip(COORDINATE_FLAGS, map(flag, [*checks, any_flag(checks)]), strict=True))
    )


def with_quality_flags(sales: DataFrame, region: BoundingBox = CALIFORNIA) -> DataFrame:
    """Add the timeline and coordinate flags."""
    return with_coordinate_flags(with_timeline_flags(sales), region)


def repair_coordinates(sales: DataFrame, region: BoundingBox = CALIFORNIA) -> DataFrame:
    """Return sales whose invalid coordinates fall within ``region`` after correcting a sign error or swap.

    ``latitude`` and ``longitude`` hold the corrected values, and ``slip`` holds the error type.
    """
    latitude = col("latitude")
    longitude = col("longitude")
    corrections = {
        "longitude sign": (latitude, -longitude),
        "latitude sign": (-latitude, longitude),
        "swapped": (longitude, latitude),
        "swapped and longitude sign": (longitude, -latitude),
    }
    candidates = [
        struct(
            lit(error_type).alias("slip"), lat.alias("latitude"), lon.alias("longitude")
        )
        for error_type, (lat, lon) in corrections.items()
    ]
    other_cols = [
        column(name) for name in sales.columns if name not in ("latitude", "longitude")
    ]
    invalid_df = filter_without_pushdown(sales, ~usable_coordinates(region))
    return invalid_df.select(*other_cols, inline(array(*candidates))).filter(
        usable_coordinates(region)
    )


@built_once
def is_invalid(rules: Sequence[ValidityRule] = VALIDITY_RULES) -> Column:
    """Return whether a sale violates any of ``rules``. Never null."""
    return any_flag(rule.broken() for rule in rules)


def drop_contact_columns(df: DataFrame) -> DataFrame:
    """Drop any contact columns present in ``df``."""
    return df.drop(*CONTACT_COLUMNS)


def filter_valid_sales(
    sales: DataFrame, rules: Sequence[ValidityRule] = VALIDITY_RULES
) -> DataFrame:
    """Filter to sales that pass all ``rules`` and drop the contact columns."""
    return drop_contact_columns(filter_without_pushdown(sales, ~is_invalid(rules)))


def cleaned_sales(sold_records: DataFrame) -> DataFrame:
    """Return the typed, valid Residential sales from raw ``sold_records``, which may be a streaming DataFrame."""
    return filter_valid_sales(cast_columns(residential(sold_records)))


def rejected_sales(
    raw_sales: DataFrame, rules: Sequence[ValidityRule] = VALIDITY_RULES
) -> DataFrame:
    """Return the sales that fail validation, with their raw values plus ``broken_rules`` and ``rule_count``."""
    violations = {rule.field: rule.broken(parse_number(rule.field)) for rule in rules}
    reasons = array_compact(
        array(*[when(is_violated, field) for field, is_violated in violations.items()])
    )
    return raw_sales.filter(any_flag(violations.values())).withColumns(
        {
            "broken_rules": array_join(reasons, ","),
            "rule_count": size(reasons).cast("long"),
        }
    )


def flag_summary(
    flagged_sales: DataFrame, reports: Mapping[str, Sequence[str]] = FLAG_REPORTS
) -> DataFrame:
    """Return one row per flag with its report name and the count and percentage of flagged rows."""
    rows = [
        {
            "report": report,
            **_check_summary_row(name, col(name)),
            "total_rows": count("*"),
        }
        for report, flags in reports.items()
        for name in flags
    ]
    return build_report(flagged_sales, rows)


def rule_summary(
    sales: DataFrame, rules: Sequence[ValidityRule] = VALIDITY_RULES
) -> DataFrame:
    """Count violations per rule and overall, with the shapes of the rate-enriched and cleaned datasets."""
    flags = {*TIMELINE_FLAGS, *COORDINATE_FLAGS}
    enriched_columns = {*data_columns(sales), RATE_MONTH, RATE} - flags
    cleaned_columns = (enriched_columns | flags) - set(CONTACT_COLUMNS)
    checks = {rule.label: rule.broken() for rule in rules} | {
        ANY_RULE_LABEL: is_invalid(rules)
    }
    results_df = sales.select(
        *[
            failed.alias(f"check_{index}")
            for index, failed in enumerate(checks.values())
        ]
    )
    shape_metrics = {
        "rows_before": count("*"),
        "rows_after": count_if(~col(results_df.columns[-1])),
        "columns_before": lit(len(enriched_columns)).cast("long"),
        "columns_after": lit(len(cleaned_columns)).cast("long"),
    }
    rows = [
        _check_summary_row(label, col(name)) | shape_metrics
        for label, name in zip(checks, results_df.columns, strict=True)
    ]
    return build_report(results_df, rows)


def null_summary(
    cleaned_df: DataFrame, columns: Sequence[str] = TYPED_COLUMNS
) -> DataFrame:
    """Return the data type and null count of each typed column after cleaning."""
    dtypes = dict(cleaned_df.dtypes)
    rows = [
        {
            "column_name": name,
            "dtype_after_cleaning": dtypes[name],
            "null_count": count("*") - count(name),
        }
        for name in columns
    ]
    return build_report(cleaned_df, rows)


def _check_summary_row(label: str, failed: Column) -> dict:
    flagged_count = count_if(failed)
    return {
        "check_name": label,
        "flagged_rows": flagged_count,
        "flagged_percent": percent(flagged_count, count("*"), 3),
    }
