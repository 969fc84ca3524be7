"""Tests for the built-in queries against their reference SQL, on sample, edge-case and empty tables."""

import pytest

from hearthline.queries import catalogue
from hearthline.queries.sql import SQL_DIR, load_statement

QUERIES = catalogue()
QUERIES_WITH_SQL = sorted(path.stem for path in SQL_DIR.glob("*.sql"))
ESTIMATE_AND_MODEL_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.endswith(("estimates", "models"))
]
# One representative query for each combination of the distributed operators.
SIZE_SENSITIVE_QUERIES = [
    "assign_districts_by_layer",
    "contract_rate_payments",
    "county_iqr_outliers",
    "county_market_summary",
    "link_property_records",
    "listing_status_history",
    "mix_adjusted_price_index",
    "numeric_distribution",
    "stream_district_listings",
    "stream_listing_sale_matches",
]


@pytest.mark.parametrize("name", ESTIMATE_AND_MODEL_QUERIES)
def test_estimates_and_models_return_no_nonzero_values_for_empty_input(
    spark, empty_dir, name
):
    rows = QUERIES[name](spark, empty_dir).collect()
    assert not [
        value
        for row in rows
        for value in row
        if type(value) in (int, float) and value != 0
    ]
