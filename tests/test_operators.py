"""Tests for the profiling, rate, cleaning and outlier operators, using hand-computed expected values."""

import pytest
from pyspark.sql.functions import col, when

from hearthline.errors import MissingColumnsError
from hearthline.operators import cleaning, outliers, profiling, rates
from hearthline.operators.features import with_market_metrics
from hearthline.operators.shaping import require_columns, cast_columns
from hearthline.sources.literals import create_local_dataframe
from tests.support import sales, table, collect_tuples


def build_typed_sales(spark, *overrides):
    return cast_columns(table(spark, "sold_records", sales(*overrides)))


def numbers(spark, **columns):
    return create_local_dataframe(
        spark,
        zip(*columns.values(), strict=True),
        ", ".join(f"{name} double" for name in columns),
    )


def test_require_columns_lists_missing_columns_in_requested_order(spark):
    with pytest.raises(MissingColumnsError, match="lacks: b, a$"):
        require_columns(spark.range(1), ["b", "id", "a"])


def test_cast_columns_converts_non_finite_values_to_null_and_is_idempotent(spark):
    typed_df = cast_columns(
        numbers(spark, close_price=[float("nan"), float("inf"), 2.5])
    )
    assert (
        collect_tuples(cast_columns(typed_df))
        == collect_tuples(typed_df)
        == [(None,), (None,), (2.5,)]
    )


def test_mostly_null_requires_rounded_null_percent_above_ninety(spark):
    null_counts = {"exactly": 90_000, "barely": 90_004, "clearly": 90_010}
    df = spark.range(100_000).select(
        *[when(col("id") >= n, "x").alias(name) for name, n in null_counts.items()]
    )
    profile = profiling.profile_columns(df)
    assert collect_tuples(
        profiling.mostly_null_columns(profile), "column_name", "null_percent"
    ) == [("clearly", 90.01)]
    assert collect_tuples(profiling.top_null_columns(profile, 2), "column_name") == [
        ("clearly",),
        ("barely",),
    ]


def test_distribution_summary_reports_status_for_non_numeric_and_missing_columns(spark):
    df = create_local_dataframe(
        spark,
        [(text, "n/a") for text in ("1", "$2", "3", "1,0", None)],
        "a string, b string",
    )
    summary_df = profiling.distribution_summary(df, ["a", "b", "c"])
    assert collect_tuples(
        summary_df,
        "status",
        "value_count",
        "missing_count",
        "p25",
        "median_p50",
        "mean_value",
        "p75",
    ) == [
        ("OK", 4, 1, 1.75, 2.5, 4.0, 4.75),
        ("NO NUMERIC VALUES", 0, 5, None, None, None, None),
        ("COLUMN NOT FOUND", None, None, None, None, None, None),
    ]


def test_rates_are_read_by_column_position_and_not_forward_filled(spark):
    weekly_rates = [
        ("2024-03-07", "6.5"),
        ("2024-03-14", "6.75"),
        ("2024-03-21", "."),
        ("2024-04-04", "6.10%"),
    ]
    monthly_rates_df = rates.monthly_rates(
        create_local_dataframe(spark, weekly_rates, "rate string, date string")
    )
    sales_df = build_typed_sales(
        spark, {}, {"close_date": "2024-04-01"}, {"close_date": "2024-02-30"}
    )
    enriched_df = rates.with_monthly_rate(sales_df, monthly_rates_df)
    assert collect_tuples(enriched_df.orderBy("row_id"), *enriched_df.columns[-2:]) == [
        ("2024-03", 6.625),
        ("2024-04", None),
        (None, None),
    ]
    coverage = rates.measure_coverage(enriched_df)
    assert coverage == rates.RateCoverage(3, {"2024-04": 1, "NaT": 1})
    assert (coverage.missing_dates, coverage.missing_rates) == (1, 2)


def test_timeline_flags_ignore_equal_or_missing_dates(spark):
    same_day = dict.fromkeys(
        ["listing_contract_date", "purchase_contract_date", "close_date"], "2024-03-10"
    )
    sales_df = build_typed_sales(
        spark,
        same_day,
        {**same_day, "purchase_contract_date": "2024-03-10 00:00:01"},
        {"listing_contract_date": "2024-02-10", "close_date": None},
        {"listing_contract_date": "2024-04-01", "purchase_contract_date": "TBD"},
    )
    flags = collect_tuples(
        cleaning.with_timeline_flags(sales_df), *cleaning.TIMELINE_FLAGS
    )
    assert flags == [
        (False, False, False),
        (False, True, True),
        (False, False, True),
        (True, False, True),
    ]


@pytest.mark.parametrize(
    ("latitude", "longitude", "raised"),
    [
        ("32.0", "-124.5", set()),
        ("42.1", "-114", set()),
        ("0", "0", {"zero", "implausible", "invalid"}),
        ("34", "118", {"positive", "implausible", "invalid"}),
        ("0", None, {"missing", "zero", "invalid"}),
    ],
)
def test_coordinate_flags(spark, latitude, longitude, raised):
    sale = cleaning.with_coordinate_flags(
        build_typed_sales(spark, {"latitude": latitude, "longitude": longitude})
    ).first()
    assert {name: sale[name] for name in cleaning.COORDINATE_FLAGS} == {
        name: name.partition("_")[0] in raised for name in cleaning.COORDINATE_FLAGS
    }


def test_invalid_sale_is_counted_per_rule_but_removed_once(spark):
    valid_overrides = [
        {"close_price": None},
        {"close_price": "$0"},
        {"days_on_market": "0", "bedrooms_total": "0"},
    ]
    sales_df = build_typed_sales(
        spark, *valid_overrides, {"close_price": "0", "living_area": "0"}
    )
    valid_df = cleaning.filter_valid_sales(sales_df)
    assert collect_tuples(valid_df, "row_id") == [(1,), (2,), (3,)]
    assert "unparsed_address" not in valid_df.columns
    assert [row.flagged_rows for row in cleaning.rule_summary(sales_df).collect()] == [
        1,
        1,
        0,
        0,
        0,
        1,
    ]


def test_market_metrics_for_default_sale(spark):
    metrics_df = with_market_metrics(build_typed_sales(spark, {}))
    assert tuple(metrics_df.first())[-8:] == (
        1.25,
        1.25,
        250.0,
        2024,
        3,
        "2024-03",
        30,
        30,
    )


def test_only_values_strictly_outside_iqr_fences_are_outliers(spark, either_plan):
    df = numbers(
        spark,
        a=[1, 2, 3, 4, 5, 6, 7, 13, 14, None] * 3,
        b=[5] * 29 + [6],
        c=[None] * 30,
    )
    summary_df = outliers.threshold_summary(
        df, outliers.compute_fences(df, ["a", "b", "c"])
    )
    assert collect_tuples(summary_df) == [
        ("a", 3, 7, 4, -3, 13, 3),
        ("b", 5, 5, 0, 5, 5, 1),
        ("c", *[None] * 5, 0),
    ]


def test_row_with_outlier_in_one_column_is_excluded_from_all_medians(spark):
    df = numbers(spark, a=[5, 5, 5, 5, 99], b=[1, 2, 3, 4, 5])
    comparison_df = outliers.before_and_after(
        df, outliers.compute_fences(df, ["a", "b"])
    )
    assert collect_tuples(comparison_df) == [
        ("Dataset rows", 5, 4),
        ("Median a", 5, 5),
        ("Median b", 3, 2.5),
    ]


def test_outlier_trimming_iterates_until_no_rows_are_removed(spark, either_plan):
    df = numbers(spark, a=[*range(1, 21), 34, 1000, 2000, None])
    iterations_df = outliers.trim_until_stable(df, ["a"])
    assert collect_tuples(iterations_df) == [
        (1, 24, 2, -10, 34),
        (2, 22, 1, -9, 31),
        (3, 21, 0, -8.5, 29.5),
    ]
