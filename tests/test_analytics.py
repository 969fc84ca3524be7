"""Tests for analytics that plain SQL cannot verify, checked against brute-force results or stated error bounds."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise
from statistics import median

import numpy as np
import pytest
from pyspark.sql.functions import col, when
from hearthline.analytics import comparables, sketches
from hearthline.analytics.comparables import SearchConfig, value_by_comparables
from hearthline.analytics.price_indexes import compute_repeat_sales_index
from hearthline.analytics.sampling import stratified_sample
from hearthline.operators.cleaning import cleaned_sales
from hearthline.operators.profiling import PERCENTILES
from hearthline.operators.residential import is_residential_lenient
from hearthline.operators.shaping import cast_columns
from hearthline.queries import estimates, markets
from hearthline.queries.inputs import load_sales_with_metrics, load_sales
from hearthline.sources.literals import create_local_dataframe
from hearthline.sources.tables import read_table
from tests.support import assert_same_rows, read_rows, sales, table, collect_tuples


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, sample_tables, awkward_dir):
    return sample_tables("0.1") if request.param == "sample" else awkward_dir


def haversine_metres(a, b):
    (lon_a, lat_a), (lon_b, lat_b) = np.radians(a), np.radians(b)
    sin_half_dlat = math.sin((lat_b - lat_a) / 2)
    sin_half_dlon = math.sin((lon_b - lon_a) / 2)
    haversine = sin_half_dlat**2 + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlon**2
    return round(2 * 6_371_000 * math.asin(math.sqrt(haversine)))


@pytest.mark.parametrize(
    "search",
    [
        pytest.param(SearchConfig(spots_per_cell=500), id="one radius"),
        pytest.param(SearchConfig(), id="small radius, then the full one"),
        pytest.param(
            SearchConfig(
                spots_per_cell=8, crowded_cell_sales=12, comparisons_per_sale=0
            ),
            id="crowded cells",
        ),
        pytest.param(
            SearchConfig(spots_per_cell=4, comparisons_per_sale=0), id="every radius"
        ),
    ],
)
def test_comparables_match_brute_force(spark, search):
    rng = random.Random(6)
    homes = []
    for row_id in rng.sample(range(10_000), 450):
        stddev = rng.choice([0, 0.000_004, 0.001, 0.02])
        location = rng.gauss(-120, stddev), min(rng.gauss(42.09, stddev), 42.1)
        seconds = rng.choice([0, 0, 1, 86_399, rng.randrange(86_400)])
        close_date = datetime(2024, 1, 1) + timedelta(
            days=20 * rng.randrange(20), seconds=seconds
        )
        homes.append((row_id, *location, close_date, 1000.0, rng.uniform(200, 900)))
    assert_same_rows(
        run_comparables_valuation(spark, homes, search), brute_force_valuation(homes)
    )


def test_dense_cluster_search_is_exact_and_pair_count_scales_linearly(
    spark, monkeypatch
):
    def generate_dense_cluster(size):
        rng = random.Random(size)
        for row_id in rng.sample(range(10**6), size):
            location = -120 + rng.uniform(-5e-6, 5e-6), 36 + rng.uniform(-4e-6, 4e-6)
            yield row_id, *location, datetime(2024, 1, 1) + timedelta(
                days=rng.randrange(3)
            ), 1000.0, rng.random()

    def count_pairs(pairs_df, *args, nearest_among=comparables._nearest_among):
        pair_counts[-1] += pairs_df.count()
        return nearest_among(pairs_df, *args)

    monkeypatch.setattr(comparables, "_nearest_among", count_pairs)
    pair_counts = [0]
    homes = list(generate_dense_cluster(600))
    assert_same_rows(
        run_comparables_valuation(spark, homes, SearchConfig()),
        brute_force_valuation(homes),
    )
    pair_counts.append(0)
    run_comparables_valuation(
        spark, generate_dense_cluster(8 * len(homes)), SearchConfig()
    )
    assert pair_counts[1] < 12 * pair_counts[0]


def run_comparables_valuation(spark, homes, config):
    schema = "row_id long, longitude double, latitude double, close_date timestamp_ntz, living_area double, "
    return collect_tuples(
        value_by_comparables(
            create_local_dataframe(spark, homes, schema + "price_per_sq_ft double"),
            config,
        )
    )


def brute_force_valuation(homes):
    expected = []
    for row_id, *location, close_date, area, _ in homes:
        recent_sales = [
            other
            for other in homes
            if timedelta(0) < close_date - other[3] <= timedelta(days=180)
        ]
        candidates = sorted(
            (haversine_metres(location, other[1:3]), other[0], other[5])
            for other in recent_sales
        )
        if nearest := [candidate for candidate in candidates if candidate[0] <= 1600][
            :5
        ]:
            price_per_sq_ft = median(comparable[2] for comparable in nearest)
            expected.append(
                (
                    row_id,
                    len(nearest),
                    nearest[0][1],
                    nearest[-1][0],
                    price_per_sq_ft,
                    price_per_sq_ft * area,
                )
            )
        else:
            expected.append((row_id, 0, None, None, None, None))
    return expected


def test_repeat_sales_index_matches_least_squares_fit(spark, data_dir):
    prices_by_parcel = defaultdict(dict)
    sales_df = load_sales(spark, data_dir).select(
        "row_id", "parcel_number", "close_date", "close_price"
    )
    for sale in sorted(sales_df.collect()):
        parcel = (sale.parcel_number or "").strip().replace("-", "")
        in_period = sale.close_date and datetime(
            2024, 1, 1
        ) <= sale.close_date < datetime(2026, 7, 1)
        if parcel and sale.close_price and in_period:
            prices_by_parcel[parcel][
                (sale.close_date.year - 2024) * 4 + (sale.close_date.month - 1) // 3
            ] = sale.close_price
    pairs = [
        pair
        for history in prices_by_parcel.values()
        for pair in pairwise(sorted(history.items()))
    ]
    valid_pairs = [
        (first, second, after / before)
        for (first, before), (second, after) in pairs
        if 0.5 <= after / before <= 2
    ]
    design_matrix = np.array(
        [np.eye(10)[second] - np.eye(10)[first] for first, second, _ in valid_pairs]
    )
    coefficients = np.linalg.lstsq(
        design_matrix[:, 1:], np.log([ratio for *_, ratio in valid_pairs])
    )[0]

    index_rows = markets.repeat_sales_index(spark, data_dir).collect()
    assert [row.pair_count for row in index_rows] == list(
        np.abs(design_matrix).sum(axis=0)
    )
    assert [row.price_index for row in index_rows] == pytest.approx(
        [100, *(100 * np.exp(coefficients))]
    )


def test_repeat_sales_index_is_null_for_quarters_disconnected_from_base(spark):
    resales = [
        ("1", "2024-01-05", "10"),
        ("1", "2024-04-05", "11"),
        ("2", "2024-07-05", "9"),
        ("2", "2024-10-05", "8"),
    ]
    records = sales(
        *[
            dict(
                zip(["parcel_number", "close_date", "close_price"], resale, strict=True)
            )
            for resale in resales
        ]
    )
    index_df = compute_repeat_sales_index(
        cleaned_sales(table(spark, "sold_records", records)), "202401", "202503"
    )
    assert collect_tuples(index_df) == [
        ("2024-Q1", 1, 100),
        ("2024-Q2", 1, pytest.approx(110)),
        ("2024-Q3", 1, None),
        ("2024-Q4", 1, None),
        ("2025-Q1", 0, None),
    ]


def test_stratified_sample_is_exact_size_uniform_and_partition_independent(
    spark, either_plan
):
    id_col = col("id")
    county = (
        when(id_col < 20_000, "large")
        .when(id_col < 20_101, "small")
        .when(id_col == 20_101, "one")
    )
    df = spark.range(20_202).select(col("id").alias("row_id"), county.alias("county"))
    sampled_rows = stratified_sample(df, "county").collect()
    assert Counter(row.county for row in sampled_rows) == {
        "large": 200,
        "small": 2,
        "one": 1,
        None: 1,
    }
    assert sum(row.sample_weight for row in sampled_rows) == pytest.approx(20_202)
    assert sum(row.row_id < 10_000 for row in sampled_rows) / 200 == pytest.approx(
        0.5, abs=2.5 / math.sqrt(200)
    )
    assert set(
        stratified_sample(df.repartition(3, "county"), "county").collect()
    ) == set(sampled_rows)


def assert_within_rank_error(estimate, values, quantile, rank_error):
    sorted_values = np.sort(values.dropna())
    if not len(sorted_values):
        assert estimate is None
        return
    ranks = (
        math.floor((quantile - rank_error) * len(sorted_values)),
        math.ceil((quantile + rank_error) * len(sorted_values)) + 1,
    )
    lower_bound, upper_bound = sorted_values[np.clip(ranks, 1, len(sorted_values)) - 1]
    assert lower_bound <= estimate <= upper_bound


def test_approx_percentiles_are_within_rank_error(spark, data_dir):
    residential_df = read_table(spark, data_dir, "sold_records").where(
        is_residential_lenient()
    )
    sales_pdf = cast_columns(residential_df, currency=True).toArrow().to_pandas()
    for row in estimates.approx_numeric_distribution(spark, data_dir).collect():
        values = sales_pdf[row.field_name]
        assert (row.value_count, row.min_value, row.max_value) == (
            values.count(),
            values.min(),
            values.max(),
        )
        for label, quantile in PERCENTILES.items():
            assert_within_rank_error(row[label], values, quantile, 0.001)


def test_approx_iqr_thresholds_report_exact_outlier_counts(spark, data_dir):
    sales_pdf = load_sales_with_metrics(spark, data_dir).toArrow().to_pandas()
    for row in estimates.approx_iqr_thresholds(spark, data_dir).collect():
        values = sales_pdf[row.field_name]
        margin = 1.5 * (row.q3 - row.q1)
        assert_within_rank_error(row.q1, values, 0.25, 0.001)
        assert_within_rank_error(row.q3, values, 0.75, 0.001)
        assert (row.lower_bound, row.upper_bound) == (row.q1 - margin, row.q3 + margin)
        assert (
            row.outlier_rows
            == ((values < row.lower_bound) | (values > row.upper_bound)).sum()
        )


def test_approx_segment_medians_are_within_rank_error(spark, data_dir):
    sales_pdf = load_sales_with_metrics(spark, data_dir).toArrow().to_pandas()
    segment_indices = defaultdict(list)
    for index, segment in enumerate(
        zip(sales_pdf.county_or_parish, sales_pdf.yr_mo, strict=True)
    ):
        segment_indices[segment].append(index)
    segments = {
        row[:2]: row
        for row in estimates.approx_segment_medians(spark, data_dir).collect()
    }
    assert {segment: row.sold_records for segment, row in segments.items()} == {
        s: len(indices) for s, indices in segment_indices.items()
    }
    for segment, row in segments.items():
        for name in ("close_price", "price_ratio", "price_per_sq_ft", "days_on_market"):
            assert_within_rank_error(
                row[f"median_{name}"],
                sales_pdf[name].take(segment_indices[segment]),
                0.5,
                0.005,
            )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    records = read_rows(data_dir, "sold_records") + read_rows(
        data_dir, "listing_records"
    )
    groups = defaultdict(list, {(True, None): records})
    for record in records:
        groups[False, record["county_or_parish"]].append(record)
    actual = {
        row[:2]: row
        for row in estimates.approx_distinct_listings(spark, data_dir).collect()
    }
    assert {group: row.record_count for group, row in actual.items()} == {
        g: len(rows) for g, rows in groups.items()
    }
    for group, row in actual.items():
        for estimate, name in (
            (row.distinct_listings, "listing_key"),
            (row.distinct_offices, "list_office_name"),
        ):
            assert estimate == pytest.approx(
                len({record[name] for record in groups[group]} - {None}),
                rel=0.05,
                abs=2,
            )


def test_sketch_input_is_repartitioned_only_above_merge_limit(spark, monkeypatch):
    monkeypatch.setattr(sketches, "MAX_MERGED_SKETCHES", 150)
    for input_partitions, expected_partitions in ((100, 100), (200, 150)):
        assert (
            sketches.prepare_sketch_input(
                spark.range(0, 10, 1, input_partitions), "id"
            ).rdd.getNumPartitions()
            == expected_partitions
        )


def test_distinct_counts_include_empty_strings_and_exclude_nulls(spark):
    df = create_local_dataframe(
        spark, [("a", ""), ("b", None)], "county string, office string"
    )
    counts_df = sketches.estimate_distinct_counts(df, "county", offices="office")
    assert set(collect_tuples(counts_df, "county", "offices")) == {
        ("a", 1),
        ("b", 0),
        (None, 1),
    }
