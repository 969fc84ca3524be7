"""Data profiling for raw string records: types, categories, nulls, distributions and cast failures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_and,
    col,
    count_if,
    desc,
    get,
    lit,
    row_number,
    struct,
    when,
)

from hearthline.functions.arithmetic import percent, round_half_even
from hearthline.functions.columns import built_once, column, flag
from hearthline.functions.parsing import (
    NUMBER_PATTERN,
    parse_currency,
    parse_number,
    parse_timestamp,
)
from hearthline.functions.text import label_missing, padded, trim_text
from hearthline.operators.residential import is_residential, is_residential_lenient
from hearthline.operators.shaping import cells, cast_columns
from hearthline.scaling.ordering import with_row_number
from hearthline.scaling.quantiles import exact_quantiles
from hearthline.schema import DATE_COLUMNS, NUMBER_COLUMNS, data_columns
from hearthline.sources.literals import create_local_dataframe

DISTRIBUTION_FIELDS = ("close_price", "living_area", "days_on_market")
PERCENTILES = {
    "p01": 0.01,
    "p05": 0.05,
    "p10": 0.10,
    "p25": 0.25,
    "median_p50": 0.50,
    "p75": 0.75,
    "p90": 0.90,
    "p95": 0.95,
    "p99": 0.99,
}
HIGH_NULL_PERCENT = 90

# Report consumers depend on these labels.
FILTER_LABEL = "PropertyType cleaned with strip().lower() == 'residential'"
STATUS_OK = "OK"
STATUS_NO_VALUES = "NO NUMERIC VALUES"
STATUS_NO_COLUMN = "COLUMN NOT FOUND"

# Bit flags for the types a value can be parsed as. A column's mask is the bitwise AND of its values' masks.
_BIGINT, _DOUBLE, _BOOLEAN = 1, 2, 4
_BOOLEAN_PATTERN = "(?i:true|false)"


def profile_columns(
    records: DataFrame, count_filter: Column | None = None
) -> DataFrame:
    """Profile each data column in one pass: its inferred ``dtype`` and nulls among rows matching ``count_filter``.

    Type inference uses all rows, so a single incompatible value changes the type. ``null_rank`` is 1 for the
    column with the most nulls; ``index`` is the column's position in the table.
    """
    column_names = data_columns(records)
    value = col("value")
    is_counted = col("_counted")
    string_casts = {
        name: column(name).cast("string")
        for name, dtype in records.dtypes
        if dtype != "string"
    }
    flagged_df = records.withColumns(
        {
            **string_casts,
            "_counted": lit(True if count_filter is None else count_filter),
        }
    )
    stats_df = (
        cells(flagged_df, column_names, ["_counted"])
        .groupBy("index")
        .agg(
            bit_and(_compatible_type_mask("value")).alias("fits"),
            count_if(is_counted & value.isNull()).alias("null_count"),
            count_if(is_counted & value.isNotNull()).alias("non_null_count"),
        )
    )
    columns_df = create_local_dataframe(
        records.sparkSession, enumerate(column_names), "index int, column_name string"
    )
    profile_df = (
        columns_df.join(stats_df, "index", "left").fillna({"fits": _DOUBLE}).fillna(0)
    )

    type_bit = col("fits").bitwiseAND
    dtype = (
        when(type_bit(_BIGINT) > 0, "bigint")
        .when(type_bit(_DOUBLE) > 0, "double")
        .when(type_bit(_BOOLEAN) > 0, "boolean")
    )
    null_percent = percent("null_count", col("null_count") + col("non_null_count"), 2)
    return profile_df.select(
        "index",
        "column_name",
        dtype.otherwise("string").alias("dtype"),
        "null_count",
        "non_null_count",
        null_percent.alias("null_percent"),
        flag(null_percent > HIGH_NULL_PERCENT).alias("over_90_percent"),
        row_number()
        .over(Window.orderBy(desc("null_count"), "column_name"))
        .cast("long")
        .alias("null_rank"),
    )


def column_types(profile_df: DataFrame) -> DataFrame:
    """Return the column names and types from a :func:`profile_columns` result, in table order."""
    return profile_df.orderBy("index").select("column_name", "dtype")


def null_report(profile_df: DataFrame) -> DataFrame:
    """Sort a :func:`profile_columns` result by null count, descending."""
    return profile_df.drop("index").orderBy("null_rank")


def mostly_null_columns(profile_df: DataFrame) -> DataFrame:
    """Filter a :func:`profile_columns` result to columns whose rounded null rate exceeds 90 percent."""
    return null_report(profile_df).filter("over_90_percent")


def top_null_columns(profile_df: DataFrame, limit: int = 20) -> DataFrame:
    """Return the ``limit`` columns with the most nulls from a :func:`profile_columns` result."""
    return null_report(profile_df).limit(limit)


def with_inferred_types(records: DataFrame) -> DataFrame:
    """Cast each string column to the type inferred from all of its values."""
    inferred_types = (
        column_types(profile_columns(records))
        .filter(col("dtype") != "string")
        .collect()
    )
    return records.withColumns(
        {name: trim_text(name).cast(dtype) for name, dtype in inferred_types}
    )


def category_frequency(records: DataFrame, name: str = "property_type") -> DataFrame:
    """Return the row count, percentage and rank per value of column ``name``. Values are trimmed and case-sensitive."""
    counts_df = records.groupBy(label_missing(name).alias(name)).agg(
        F.count("*").alias("row_count")
    )
    ranked_df = with_row_number(counts_df, [desc("row_count"), name], "frequency_rank")
    total = ranked_df.agg(F.sum("row_count")).scalar()
    return ranked_df.select(
        name,
        "row_count",
        percent("row_count", total, 2).alias("row_percent"),
        "frequency_rank",
    )


def filter_summary(records: DataFrame) -> DataFrame:
    """Return one row reconciling the lenient residential filter's counts with its input and the exact filter."""
    column_count = lit(len(data_columns(records))).cast("long")
    rows_before = F.count("*")
    rows_after = count_if(is_residential_lenient())
    return records.agg(
        lit(FILTER_LABEL).alias("filter_applied"),
        rows_before.alias("rows_before_filter"),
        rows_after.alias("rows_after_filter"),
        (rows_before - rows_after).alias("rows_removed"),
        count_if(is_residential()).alias("rows_exact_match"),
        column_count.alias("columns_before_filter"),
        column_count.alias("columns_after_filter"),
    )


def distribution_summary(
    records: DataFrame, fields: Sequence[str] = DISTRIBUTION_FIELDS
) -> DataFrame:
    """Report counts, mean, range and exact percentiles of ``fields``, parsed as currency, to 2 decimals.

    A field that is missing or has no numeric values still gets a row, with the reason in ``status``.
    """
    present_fields = [name for name in fields if name in records.columns]
    numeric_df = cast_columns(records, (), present_fields, currency=True).select(
        *[
            (
                col(name)
                if name in present_fields
                else lit(None).cast("double").alias(name)
            )
            for name in fields
        ]
    )
    quantiles = {"min_value": 0.0, **PERCENTILES, "max_value": 1.0}
    aggregates = [
        F.count("*").alias("_rows"),
        array(*map(F.count, fields)).alias("_counts"),
        array(*map(avg, fields)).alias("_means"),
    ]
    summary_df = exact_quantiles(
        numeric_df, fields, list(quantiles.values()), aggregates=aggregates
    )
    per_field_df = cells(summary_df, fields, ["_rows", "_counts", "_means"])

    name = get(lit(list(fields)), "index")
    count = when(name.isin(present_fields), get("_counts", "index"))
    statistics = [(label, col("value")[index]) for index, label in enumerate(quantiles)]
    statistics.insert(
        list(quantiles).index("median_p50") + 1, ("mean_value", get("_means", "index"))
    )
    return per_field_df.select(
        name.alias("field_name"),
        when(count > 0, STATUS_OK)
        .when(count == 0, STATUS_NO_VALUES)
        .otherwise(STATUS_NO_COLUMN)
        .alias("status"),
        count.alias("value_count"),
        (col("_rows") - count).alias("missing_count"),
        *[
            round_half_even(statistic, 2).alias(label)
            for label, statistic in statistics
        ],
    )


def cast_failure_summary(
    records: DataFrame,
    date_columns: Sequence[str] = DATE_COLUMNS,
    number_columns: Sequence[str] = NUMBER_COLUMNS,
) -> DataFrame:
    """Report the number of failed casts and the most frequent invalid value per extract month and column."""
    column_names = [*date_columns, *number_columns]
    value = col("value")
    invalid_text = col("lost_text")
    row_count = col("count")
    is_date = col("index") < len(date_columns)
    cast_failed = when(is_date, parse_timestamp(value).isNull()).otherwise(
        parse_number(value).isNull()
    )
    # Valid values collapse into one group, so only the few invalid strings are shuffled as distinct keys.
    outcomes_df = (
        cells(records, column_names, ["extract_month"])
        .groupBy(
            "extract_month",
            "index",
            value.isNull().alias("is_null"),
            when(cast_failed, value).alias("lost_text"),
        )
        .count()
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, row_count).otherwise(0))

    frequency_sort_key = when(
        invalid_text.isNotNull(), struct(-row_count, invalid_text)
    )
    return outcomes_df.groupBy(
        "extract_month", get(lit(column_names), "index").alias("column_name")
    ).agg(
        count_rows_where(col("is_null")).alias("raw_nulls"),
        count_rows_where(~col("is_null") & invalid_text.isNull()).alias("readable"),
        count_rows_where(invalid_text.isNotNull()).alias("lost"),
        count_rows_where(~is_date & parse_currency(invalid_text).isNotNull()).alias(
            "rescued_by_currency"
        ),
        F.min(frequency_sort_key)["lost_text"].alias("top_lost_text"),
    )


@built_once
def _compatible_type_mask(name: str) -> Column:
    text = col(name)
    integer_pattern = padded(r"[+-]?+\d++")
    # Fast path: the first three regex checks classify nearly every value without a cast.
    return (
        when(text.rlike(r"^-?+\d{1,18}+\.\d*+\z"), _DOUBLE)
        .when(text.rlike(r"^-?+\d{1,18}+\z"), _BIGINT | _DOUBLE)
        .when(~text.rlike(padded(f"{NUMBER_PATTERN}|{_BOOLEAN_PATTERN}")), 0)
        .when(text.rlike(padded(_BOOLEAN_PATTERN)), _BOOLEAN)
        .when(
            text.rlike(integer_pattern) & trim_text(text).try_cast("long").isNotNull(),
            _BIGINT | _DOUBLE,
        )
        .when(parse_number(text).isNotNull(), _DOUBLE)
        .when(text.isNotNull(), 0)
    )
