"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from hearthline.queries import catalogue
from tests.support import get_physical_plan

QUERIES = catalogue()


@pytest.fixture
def plan_of(spark, sample_tables, capsys):
    return lambda name: get_physical_plan(
        QUERIES[name](spark, sample_tables("0.1")), capsys
    )


@pytest.mark.parametrize(
    "name",
    [
        "timeline_flags",
        "market_metrics",
        "parse_extract_records",
        "points_in_districts",
        "assign_districts_by_layer",
        "nearest_district_for_unmatched",
        "contract_rate_payments",
    ],
)
def test_row_level_queries_avoid_shuffles_cross_joins_and_python_udfs(plan_of, name):
    assert not re.search(
        r"\bExchange |Cartesian|NestedLoop|Python|InArrow|InPandas", plan_of(name)
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("project_sale_points")
    assert "EqualTo(property_type,Residential)" in plan
    assert "public_remarks" not in plan and "close_date" not in plan


def test_parse_expression_is_not_duplicated_across_filters(plan_of):
    assert plan_of("project_sale_points").count("RLIKE(latitude") == 1


def test_monthly_rates_use_broadcast_join(plan_of):
    assert "BroadcastHashJoin" in plan_of("attach_monthly_rates")


def test_comparable_sales_self_join_is_not_broadcast(plan_of):
    assert "Broadcast" not in plan_of("comparable_sales")


@pytest.mark.parametrize(
    "name", ["approx_numeric_distribution", "approx_segment_medians"]
)
def test_sketch_queries_preserve_scan_parallelism(plan_of, name):
    assert not re.search(r"Coalesce \d", plan_of(name))


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert "TakeOrderedAndProject" in plan_of("complete_feature_sample")
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("top_offices_by_county"))
