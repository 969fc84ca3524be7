"""Tests for column expressions, focusing on inputs where Spark's built-in functions behave differently."""

import csv
import sys
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from hearthline.functions import (
    arithmetic,
    coordinates,
    csv_fields,
    dates,
    parsing,
    text,
)
from hearthline.functions.columns import column, content_digest
from hearthline.sources.literals import create_local_dataframe
from tests.awkward_tables import csv_line
from tests.support import configured


def evaluate_expression(spark, build_expr, values, dtype="string"):
    """Evaluate ``build_expr`` on a column of ``values`` and return a dict mapping each input to its result."""
    df = create_local_dataframe(spark, [[value] for value in values], f"value {dtype}")
    return dict(
        zip(
            values,
            [row[0] for row in df.select(build_expr("value")).collect()],
            strict=True,
        )
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number_accepts_only_finite_decimals(spark, ansi):
    valid = {
        "3.": 3,
        ".5": 0.5,
        "+7": 7,
        "-2.5E-1": -0.25,
        "\t12\N{NO-BREAK SPACE}\n": 12,
        "1" * 30: 1e30 / 9,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "-",
        "12d",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "1e",
        "$1,200",
        "1 2",
        "٣",
    ]
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate_expression(
            spark, parsing.parse_number, list(valid)
        ) == pytest.approx(valid)
        assert evaluate_expression(
            spark, parsing.parse_number, invalid
        ) == dict.fromkeys(invalid)


def test_parse_currency_strips_only_dollar_signs_and_commas(spark):
    expected = {
        "$1,200": 1200,
        " $ 5": 5,
        "-$3.50": -3.5,
        "$": None,
        "12d": None,
        "€5": None,
        None: None,
    }
    assert (
        evaluate_expression(spark, parsing.parse_currency, list(expected)) == expected
    )


def test_parse_timestamp_accepts_only_valid_iso_dates_and_timestamps(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        " 2024-03-10T02:30:00\t": datetime(2024, 3, 10, 2, 30),
        "2261-12-31 23:59:59": datetime(2261, 12, 31, 23, 59, 59),
    }
    invalid = [
        "2023-02-29",
        "2024",
        "2024-3-5",
        "03/15/2024",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00",
        None,
    ]
    expected = valid | dict.fromkeys(
        [*invalid, "2024-01-01T10:00:00Z", "2024-01-01 10:00:00.5"]
    )
    assert (
        evaluate_expression(spark, parsing.parse_timestamp, list(expected)) == expected
    )


def test_parse_timestamp_accepts_exactly_the_supported_year_range(spark):
    parsed = evaluate_expression(
        spark, parsing.parse_timestamp, [f"{year:04d}-06-01" for year in range(10_000)]
    )
    years = [timestamp.year for timestamp in parsed.values() if timestamp]
    assert years == list(range(parsing.FIRST_YEAR, parsing.LAST_YEAR + 1))


def test_parse_timestamp_supports_additional_formats(spark):
    expected = {
        "03/15/2024": datetime(2024, 3, 15),
        "2024-03-16": datetime(2024, 3, 16),
        "03/15/3024": None,
        "x": None,
    }
    assert (
        evaluate_expression(
            spark,
            lambda name: parsing.parse_timestamp(name, ["MM/dd/yyyy"]),
            list(expected),
        )
        == expected
    )


def test_trim_text_strips_unicode_whitespace(spark):
    separators = range(0x1C, 0x20)
    whitespace = "".join(
        chr(code)
        for code in range(sys.maxunicode)
        if chr(code).isspace() and code not in separators
    )
    zero_width_space = "\N{ZERO WIDTH SPACE}"
    expected = {
        f"{whitespace}a \n b{whitespace}": "a \n b",
        whitespace: "",
        None: None,
        zero_width_space: zero_width_space,
    }
    assert evaluate_expression(spark, text.trim_text, list(expected)) == expected


def test_label_missing_distinguishes_null_from_blank(spark):
    expected = {None: "(missing)", " \t": "(blank)", " Land ": "Land"}
    assert evaluate_expression(spark, text.label_missing, list(expected)) == expected


def test_days_between_floors_elapsed_time_across_dst_change(spark):
    start = dates.timestamp_literal("2024-03-09 23:00:00")
    expected = {
        "2024-03-10 01:00:00": 0,
        "2024-03-09 22:00:00": -1,
        "2024-03-10 23:00:00": 1,
        None: None,
    }
    actual = evaluate_expression(
        spark,
        lambda name: dates.days_between(start, parsing.parse_timestamp(name)),
        list(expected),
    )
    assert actual == expected


def test_month_numbers_and_labels_are_consistent(spark):
    def next_month_label(name):
        return dates.month_label(dates.month_number(parsing.parse_timestamp(name)) + 1)

    assert evaluate_expression(
        spark, next_month_label, ["2024-12-31", "2024-01-01"]
    ) == {"2024-12-31": "2025-01", "2024-01-01": "2024-02"}
    assert (
        dates.parse_month_number("2024-03")
        == dates.parse_month_number("202403")
        == 2024 * 12 + 2
    )


def test_round_half_even_scales_before_rounding(spark):
    expected = {0.125: 0.12, 0.375: 0.38, 1.015: 1.01, -0.125: -0.12, None: None}
    assert (
        evaluate_expression(
            spark,
            lambda name: arithmetic.round_half_even(name, 2),
            list(expected),
            "double",
        )
        == expected
    )


def test_ratio_and_percent_are_null_for_invalid_denominators(spark):
    ratios = evaluate_expression(
        spark,
        lambda name: arithmetic.guarded_ratio(lit(6), name),
        [3.0, 0.0, -2.0, None],
        "double",
    )
    assert ratios == {3.0: 2.0, 0.0: None, -2.0: None, None: None}
    assert evaluate_expression(
        spark, lambda name: arithmetic.percent(lit(1), name, 3), [3, 0], "long"
    ) == {3: 33.333, 0: None}


def test_resolve_crs_matches_on_name_suffix(spark):
    expected = {
        None: coordinates.WGS84,
        "urn:ogc:def:crs:OGC:1.3:CRS84": coordinates.WGS84,
        "EPSG:4326": coordinates.WGS84,
        "urn:ogc:def:crs:EPSG::3857": coordinates.WEB_MERCATOR,
        "EPSG:3310": None,
    }
    assert (
        evaluate_expression(
            spark, lambda name: coordinates.resolve_crs(col(name)), list(expected)
        )
        == expected
    )


def test_content_digest_distinguishes_nulls_and_field_boundaries(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a", "null"),
        ('a","b', "c"),
        ("a", 'b","c'),
        ("a", None),
    ]
    digests_df = (
        create_local_dataframe(spark, rows, "x string, y string")
        .select(content_digest(["x", "y"]))
        .distinct()
    )
    assert digests_df.count() == len(set(rows))


def test_column_escapes_dots_and_backticks(spark):
    assert spark.range(1).toDF("a.`b`").select(column("a.`b`")).columns == ["a.`b`"]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ",\n\r\\#é\x00'), min_size=1, max_size=5),
        min_size=30,
        max_size=60,
    )
)
def test_split_record_round_trips_csv_quoting(spark, records):
    quoting_modes = csv.QUOTE_MINIMAL, csv.QUOTE_ALL
    expected = {
        csv_line(fields, quoting): fields
        for fields in records
        for quoting in quoting_modes
    }
    assert (
        evaluate_expression(spark, csv_fields.split_record, list(expected)) == expected
    )
    assert list(
        evaluate_expression(spark, csv_fields.field_count, list(expected)).values()
    ) == list(map(len, expected.values()))


def test_split_record_preserves_unescaped_quotes_and_long_fields(spark):
    long_field = '"",' * 100_000
    expected = {
        '5" pipe,b': ['5" pipe', "b"],
        ' "a",b': [' "a"', "b"],
        csv_line([long_field]): [long_field],
    }
    assert (
        evaluate_expression(spark, csv_fields.split_record, list(expected)) == expected
    )
