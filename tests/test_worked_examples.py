"""Test queries on small synthetic datasets against manually calculated expected results."""

import json
from datetime import datetime
from itertools import count

import pytest

from hearthline.queries import catalogue
from tests.awkward_tables import feature_collection, polygon, square
from tests.support import assert_same_rows, sales, collect_tuples, write_tables

QUERIES = catalogue()
# The default sale closes on 10 March 2024 at 500,000 dollars for 2,000 square feet, at the center of this district.
DISTRICTS = [
    {
        "feature_id": 1,
        "district_type": "Unified",
        "district_name": "North",
        "geometry_json": json.dumps(polygon(square(-120, 35, 1))),
    }
]
RATES = [
    {"observation_date": day, "rate_percent": rate}
    for day, rate in [
        ("2024-01-04", "5"),
        ("2024-02-01", "5.5"),
        ("2024-02-01", "6.5"),
        ("2024-03-07", "7"),
    ]
]
OUTSIDE = {"longitude": "-117"}
INVALID = {"living_area": "0"}
LAND = {"property_type": "Land"}


def sold(price, close_date="2024-03-10", **changes):
    return {"close_price": price and str(price), "close_date": close_date, **changes}


def listed(listing_key, status, price=None, **changes):
    return {
        "listing_key": listing_key,
        "standard_status": status,
        "list_price": price and str(price),
        **changes,
    }


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on sales and listings specified as overrides of the default record."""
    input_dirs = (tmp_path / str(index) for index in count())

    def run_query(query_name, *changes, listings=(), **tables):
        lookups = {"district_features": DISTRICTS, "weekly_rates": RATES}
        records = {"sold_records": sales(*changes), "listing_records": sales(*listings)}
        return collect_tuples(
            QUERIES[query_name](
                spark, write_tables(next(input_dirs), lookups | records | tables)
            )
        )

    return run_query


def test_county_market_summary(run):
    actual = run(
        "county_market_summary",
        sold(400_000),
        sold(600_000),
        sold(None, **OUTSIDE),
        {"county_or_parish": None},
        INVALID,
    )
    alder_row = (
        "Alder",
        3,
        500_000.0,
        400_000.0,
        1.25,
        250.0,
        30.0,
        30.0,
        30.0,
        1,
        66.667,
        1,
    )
    assert_same_rows(actual, [alder_row, (None, 1, *alder_row[2:9], 1, 100.0, 2)])


def test_quality_flag_summary(run):
    actual = run(
        "quality_flag_summary",
        {"purchase_contract_date": "2024-03-11"},
        {"latitude": "0"},
        INVALID,
        LAND,
    )
    expected_flags = [
        "purchase_after_close",
        "negative_timeline",
        "zero_coordinates",
        "implausible_coordinates",
        "invalid_coordinates",
    ]
    assert len(actual) == 8
    assert {row[1]: row[2:] for row in actual if row[2]} == {
        f"{name}_flag": (1, 33.333, 3) for name in expected_flags
    }


def test_typed_null_summary(run):
    actual = run(
        "typed_null_summary",
        sold("TBD"),
        sold(1, "2024-02-30"),
        sold(1, "2024-04-01", year_built="1990"),
        INVALID,
    )
    expected = {
        "close_date": 1,
        "close_price": 1,
        "lot_size_acres": 3,
        "year_built": 2,
        "rate_30yr_fixed": 2,
    }
    assert (
        len(actual) == 16
        and {column: null_count for column, _, null_count in actual if null_count}
        == expected
    )


def test_metric_completeness(run):
    actual = run(
        "metric_completeness",
        {"original_list_price": "0"},
        sold(1, None),
        OUTSIDE,
        sold(None),
    )
    assert [row[1:] for row in actual] == [(2, 50.0)] * 2 + [(3, 75.0)] * 4 + [
        (4, 100.0)
    ] + [(3, 75.0)] * 2


def test_extract_checks_and_null_drift(run):
    headers = {
        "Listing202401.csv": "property_type,city",
        "Sold202401.csv": "a,b",
        "Sold202402_filled.csv": "a,b,c",
    }
    lines = [
        (0, '"x,y"'),
        (0, "x,"),
        (0, ""),
        (1, "1,NA"),
        (1, "1,2"),
        (2, ",2,3"),
        (2, "1,2"),
    ]
    extract_tables = {
        "extract_files": [
            {"file_id": i, "file_name": name, "header_line": headers[name]}
            for i, name in enumerate(headers)
        ],
        "extract_lines": [
            {"line_id": i, "file_id": file, "line_text": text}
            for i, (file, text) in enumerate(lines)
        ],
    }
    checks = {row[:2]: row[2:] for row in run("check_extract_files", **extract_tables)}
    assert len(checks) == 60 and checks["sold", "202403"] == (
        "missing",
        None,
        None,
        None,
        None,
    )
    assert checks["listing", "202401"] == (
        "normal",
        "Listing202401.csv",
        "listing_contract_date",
        2,
        1,
    )
    assert (checks["sold", "202402"][0], *checks["sold", "202402"][3:]) == (
        "fallback",
        2,
        1,
    )
    assert sorted(run("null_drift_by_month", **extract_tables)) == [
        ("202401", "a", True, 2, 0, 0.0, 25.0),
        ("202401", "b", True, 2, 1, 50.0, 75.0),
        ("202402", "a", True, 2, 1, 50.0, 25.0),
        ("202402", "b", False, 2, 2, 100.0, 75.0),
    ]


def test_coercion_loss_report(run):
    actual = run(
        "coercion_loss_report",
        *map(sold, [" 5 ", None, "TBD", "TBD", "$1,200", "$1,200", " "]),
    )
    assert (
        len(actual) == 15 and ("202403", "close_price", 1, 1, 5, 2, "$1,200") in actual
    )


def test_contract_rate_payments(run):
    contracts = [
        {"purchase_contract_date": day}
        for day in ("2024-02-15", "2024-02-15 00:00:01", None)
    ]
    # Monthly payment on a 400,000 dollar loan at 6 percent over 30 years.
    expected = [
        (1, datetime(2024, 2, 1), 6.0, 2398.202100611),
        (2, None, None, None),
        (3, None, None, None),
    ]
    assert_same_rows(run("contract_rate_payments", *contracts), expected)


def test_county_iqr_outliers(run):
    actual = run(
        "county_iqr_outliers",
        *map(sold, [10, 20, 30, 40, 71]),
        sold(9000, county_or_parish="Birch"),
    )
    alder_rows = [
        (row_id, "Alder", row_id == 5, False, False, row_id == 5, -10.0, 70.0)
        for row_id in range(1, 6)
    ]
    assert_same_rows(
        actual, [*alder_rows, (6, "Birch", False, False, False, False, 9000.0, 9000.0)]
    )


def test_stage_row_reconciliation(run):
    changes = [
        {},
        {},
        OUTSIDE,
        sold(500_000, "2024-04-01"),
        sold(9_000_000),
        INVALID,
        LAND,
    ]
    actual = run(
        "stage_row_reconciliation", *changes, {**LAND, "extract_month": "202404"}
    )
    assert sorted(actual) == [
        ("202403", 7, 6, 5, 5, 5, 4, 4, True),
        ("202404", 1, 0, 0, 0, 0, 0, 0, True),
    ]


def test_repeated_listing_keys(run):
    versions = [sold(5), sold(5, extract_month="202404"), sold("5.0"), sold(7)]
    actual = run(
        "repeated_listing_keys",
        *({**sale, "listing_key": "A"} for sale in versions),
        {},
        *[{"listing_key": None}] * 2,
    )
    assert actual == [("A", 4, 2, 3, 1, 4, 5.0, 7.0)]


def test_late_sale_arrivals(run):
    late_sale = {"extract_month": "202405"}
    actual = run(
        "late_sale_arrivals",
        {},
        {**late_sale, "listing_key": "K1"},
        late_sale,
        *[{"listing_key": None}] * 2,
        LAND,
    )
    assert sorted(actual) == [("2024-03", 0, 3, 75.0), ("2024-03", 2, 1, 100.0)]


def test_listing_status_history_and_price_cuts(run):
    snapshots = [
        ("Active", 500),
        ("Active", "500.0"),
        ("Active", 400),
        ("Closed", 400),
        ("Closed", 440),
    ]
    listings = [
        listed("A", *snapshot, extract_month=f"20240{month}")
        for month, snapshot in enumerate(snapshots, 1)
    ]
    assert sorted(run("listing_status_history", listings=listings)) == [
        ("A", 1, "Active", 500.0, "202401", "202403", None),
        ("A", 2, "Active", 400.0, "202403", "202404", -100.0),
        ("A", 3, "Closed", 400.0, "202404", "202405", 0.0),
        ("A", 4, "Closed", 440.0, "202405", None, 40.0),
    ]
    assert sorted(run("monthly_price_cuts", listings=listings)) == [
        ("202403", 1, 0, 100, 20),
        ("202405", 0, 1, None, None),
    ]


def test_link_property_records(run):
    actual = run(
        "link_property_records",
        {"parcel_number": ""},
        {"parcel_number": "12-3"},
        {
            "parcel_number": " 123",
            "unparsed_address": "1 Elm St",
            "postal_code": "90001-1234",
        },
        {"unparsed_address": "1 ELM ST ", "postal_code": "90001"},
        {"listing_key": " K4"},
        {
            "listing_key": "123",
            "parcel_number": "",
            "unparsed_address": "1 Elm St",
            "postal_code": "90002",
        },
    )
    assert sorted(actual) == [
        (1, 1, 1),
        (2, 2, 4),
        (3, 2, 4),
        (4, 2, 4),
        (5, 2, 4),
        (6, 6, 1),
    ]


def test_district_market_summary(run):
    actual = run(
        "district_market_summary",
        sold(600_000),
        sold(500_000),
        sold(400_000, **OUTSIDE),
    )
    assert_same_rows(
        actual,
        [
            ("North", 2, 1, 550e3, 275.0, 1.375, 30.0, 1.1),
            (None, 1, 1, 400e3, 200.0, 1.0, 30.0, 0.8),
        ],
    )


def test_market_segment_rollup(run):
    actual = run(
        "market_segment_rollup", sold(400_000, property_sub_type="Condo"), sold(600_000)
    )
    condo_stats = (1, 400e3, 200.0, 30.0)
    other_stats = (1, 600e3, 300.0, 30.0)
    total_stats = (2, 500e3, 250.0, 30.0)
    expected = [
        (0, None, None, None, *total_stats),
        (1, "Alder", None, None, *total_stats),
    ]
    for depth, year in ((2, None), (3, 2024)):
        expected += [
            (depth, "Alder", "Condo", year, *condo_stats),
            (depth, "Alder", None, year, *other_stats),
        ]
    assert_same_rows(actual, expected)


def test_top_offices_by_county(run):
    actual = run(
        "top_offices_by_county",
        *(
            sold(10, list_office_name=name)
            for name in ["Z ", "z", *"abcdefghijk", None, "", " "]
        ),
    )
    other_offices = [
        ("Alder", rank, name, 1, 10.0, 6.25) for rank, name in enumerate("abcdefghi", 2)
    ]
    assert sorted(actual) == [("Alder", 1, "z", 2, 20.0, 12.5), *other_offices]


def test_monthly_trend_and_rolling_prices(run):
    changes = [
        sold(400_000, "2024-02-10"),
        sold(440_000),
        sold(560_000),
        sold(600_000, "2025-03-01"),
    ]
    assert sorted(run("monthly_market_trend", *changes)) == [
        ("2024-02", 1, 400e3, 400e3, 200.0, 1.0, 30.0, 6.0, None, None),
        ("2024-03", 2, 1000e3, 500e3, 250.0, 1.25, 30.0, 7.0, 1.25, None),
        ("2025-03", 1, 600e3, 600e3, 300.0, 1.5, 30.0, None, None, 1.2),
    ]
    assert sorted(run("rolling_county_prices", *changes)) == [
        ("Alder", "2024-02", 1, 1, 400e3, 200.0),
        ("Alder", "2024-03", 2, 3, 440e3, 220.0),
        ("Alder", "2025-03", 1, 1, 600e3, 300.0),
    ]


def test_county_rate_sensitivity(run):
    # At rates of 5, 6 and 7 percent, monthly sale counts are 1, 1 and 2, and prices decrease linearly.
    changes = [
        sold(600_000, "2024-01-20"),
        sold(500_000, "2024-02-20"),
        sold(400_000),
        sold(400_000),
    ]
    actual = run("county_rate_sensitivity", *changes, {"county_or_parish": "Birch"})
    assert sorted(actual) == [("Alder", 3, 0.866025, -1.0), ("Birch", 1, None, None)]


def test_county_supply_demand(run):
    listings = [
        listed("A", "Active"),
        listed("A", "Closed"),
        listed("B", "Pending", listing_contract_date="2023-06-01"),
    ]
    actual = sorted(run("county_supply_demand", {}, {}, listings=listings))
    assert len(actual) == 30 and actual[-1] == ("Alder", "2026-06", 0, 0, 1, None)
    assert [row[2:] for row in actual[:3]] == [
        (1, 0, 2, None),
        (0, 0, 2, None),
        (0, 2, 1, 0.5),
    ]


def test_listing_to_sale_conversion(run):
    listings = [
        listed("A", "Active"),
        listed("A", "Closed", original_list_price="1000"),
        listed("K3", "Closed"),
    ]
    actual = run(
        "listing_to_sale_conversion",
        sold(1, listing_key="A"),
        sold(900, listing_key="A"),
        INVALID,
        listings=listings,
    )
    assert actual == [("Alder", "2024-01", 2, 1, 50.0, 60.0, 0.9)]


def test_listing_survival_curve(run):
    outcomes = [
        ("Closed", "01-20"),
        ("Expired", "01-20"),
        ("Closed", "01-30"),
        ("Active", "01-11"),
        ("Closed", "01-01"),
    ]
    listings = [
        listed(f"L{i}", status, contract_status_change_date=f"2024-{day}")
        for i, (status, day) in enumerate(outcomes)
    ]
    actual = run("listing_survival_curve", listings=listings * 2)
    assert sorted(actual) == [("Alder", 10, 4, 1, 0.75), ("Alder", 20, 2, 1, 0.375)]


def test_reconcile_listings_with_sales(run):
    listings = [
        listed("K1", "Active", 1),
        listed(
            "K1",
            "Closed",
            "5e5",
            listing_contract_date="2024-01-10 09:00:00",
            city="Elm",
        ),
        listed("K2", "Pending", 7, county_or_parish="alder"),
        listed("X", "Closed"),
        listed("Y", None),
    ]
    assert sorted(
        run("reconcile_listings_with_sales", {}, {}, {}, listings=listings)
    ) == [
        ("K1", 2, 1, "matched", ""),
        ("K2", 3, 2, "sold_not_closed", "county_or_parish,list_price"),
        ("K3", None, 3, "sale_without_listing", None),
        ("X", 4, None, "closed_without_sale", None),
        ("Y", 5, None, "unsold", None),
    ]


def test_sale_hotspots(run):
    cells = [(0, 0)] * 3 + [(1, 1)] * 4 + [(3, 1)] * 3 + [(2, 1), (9, 9)]
    actual = run(
        "sale_hotspots",
        *(
            {"longitude": str(x / 64 - 120), "latitude": str(y / 64 + 36)}
            for x, y in cells
        ),
    )
    assert sorted(actual) == [
        (-7680, 2304, 3, -7680, 2304, 2, 7),
        (-7679, 2305, 4, -7680, 2304, 2, 7),
        (-7677, 2305, 3, -7677, 2305, 1, 3),
    ]


def test_mix_adjusted_price_index(run):
    # Prices rise 10 percent in both cities, while the sales mix shifts from the cheaper city to the more expensive one.
    january = [sold(100, "2024-01-20", city="Cheap")] * 2 + [
        sold(300, "2024-01-20", city="Dear")
    ]
    march = [sold(110, city="Cheap")] * 2 + [sold(330, city="Dear")]
    actual = run(
        "mix_adjusted_price_index",
        *january,
        *march,
        sold(330, "2024-04-01", city="Dear"),
        sold(1, city=None),
    )
    assert [row[:2] for row in sorted(actual)] == [
        ("2024-01", 3),
        ("2024-03", 3),
        ("2024-04", 1),
    ]
    assert [row[2] for row in sorted(actual)] == pytest.approx([100, 110, 110])


def test_repairable_coordinates(run):
    actual = run(
        "repairable_coordinates",
        {"longitude": "119.5"},
        {"latitude": "-117", "longitude": "34"},
        {"latitude": "0"},
        {},
    )
    assert sorted(actual) == [
        (1, "K1", "longitude sign", 35.5, -119.5, "North"),
        (2, "K2", "swapped", 34.0, -117.0, None),
    ]


def test_district_border_changes(run):
    previous_districts = [
        ("Unified", "North", polygon(square(-120, 35, 0.25))),
        ("Unified", "Old", polygon(square(-119.6, 35, 3))),
    ]
    layers = [
        {
            "file_name": "old.geojson",
            "geojson_text": feature_collection(previous_districts),
        }
    ]
    same_district_sale = {"longitude": "-119.9", "latitude": "35.1"}
    actual = run(
        "district_border_changes",
        {},
        {},
        OUTSIDE,
        same_district_sale,
        district_files=layers,
    )
    assert_same_rows(
        actual, [("old.geojson", "Old", "North", 2), ("old.geojson", "Old", None, 1)]
    )
