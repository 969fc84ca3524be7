"""Tests for model quality on held-out sales and for data leakage from the holdout set."""

import math

import numpy as np
import pytest

from hearthline.models import anomalies, submarkets
from hearthline.models.bidding import (
    BiddingModel,
    compute_ranking_metrics,
    add_above_list_label,
)
from hearthline.models.forecast import forecast_monthly_sales
from hearthline.models.valuation import fit_price_model
from hearthline.operators.cleaning import cleaned_sales
from hearthline.operators.features import with_market_metrics
from hearthline.queries import models
from hearthline.queries.inputs import load_analysis_set, load_sales_with_metrics
from hearthline.sources.literals import create_local_dataframe
from tests.support import (
    assert_same_rows,
    read_rows,
    sales,
    table,
    collect_tuples,
    write_tables,
)


def to_pandas(df):
    return df.toArrow().to_pandas()


def build_sales_with_metrics(spark, *overrides):
    return with_market_metrics(
        cleaned_sales(table(spark, "sold_records", sales(*overrides)))
    )


def write_modified_recent_sales(data_dir, output_dir, **overrides):
    records = read_rows(data_dir, "sold_records")
    for record in records:
        is_recent = (record["close_date"] or "").startswith("2026")
        record.update(
            {
                name: value
                for name, value in overrides.items()
                if is_recent and (record[name] or "") > "1"
            }
        )
    return write_tables(output_dir, {"sold_records": records})


def test_price_model_beats_county_median_baseline_and_reports_errors(
    spark, sample_tables
):
    data_dir = sample_tables("0.01")
    sales_pdf = to_pandas(load_sales_with_metrics(spark, data_dir))
    train_pdf = sales_pdf[sales_pdf.close_date < "2026-01-01"]
    scored_pdf = to_pandas(models.predict_close_price(spark, data_dir)).merge(
        sales_pdf[["row_id", "county_or_parish"]]
    )
    county_medians = scored_pdf.county_or_parish.map(
        train_pdf.groupby("county_or_parish").close_price.median()
    )
    model_error = (
        (scored_pdf.predicted_price / scored_pdf.close_price - 1).abs().median()
    )
    baseline_error = (
        (
            county_medians.fillna(train_pdf.close_price.median())
            / scored_pdf.close_price
            - 1
        )
        .abs()
        .median()
    )
    assert len(scored_pdf) == (sales_pdf.close_date >= "2026-01-01").sum()
    assert model_error <= 0.7 * baseline_error
    expected = (scored_pdf.close_price.count(), model_error, baseline_error)
    assert models.price_model_errors(spark, data_dir).first() == pytest.approx(expected)


def test_living_area_imputation_beats_global_median_baseline(spark, sample_tables):
    sales_pdf = to_pandas(load_sales_with_metrics(spark, sample_tables("0.01")))
    scored_pdf = to_pandas(models.impute_living_area(spark, sample_tables("0.01")))
    train_pdf = sales_pdf[
        (sales_pdf.close_date < "2026-01-01") & sales_pdf.living_area.notna()
    ]
    assert set(scored_pdf.row_id) == set(sales_pdf.row_id) - set(train_pdf.row_id)
    baseline_error = (
        (train_pdf.living_area.median() - scored_pdf.living_area).abs().median()
    )
    assert (
        scored_pdf.estimated_area - scored_pdf.living_area
    ).abs().median() <= 0.7 * baseline_error


def test_bidding_model_meets_auc_threshold_and_is_calibrated(spark, sample_tables):
    scored_df = models.predict_sale_above_list(spark, sample_tables("0.01"))
    scored_pdf = to_pandas(scored_df)
    positives = scored_pdf.probability[scored_pdf.above_list].to_numpy()
    negatives = scored_pdf.probability[~scored_pdf.above_list].to_numpy()
    roc_auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert roc_auc >= 0.65
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.above_list.mean(), abs=0.08
    )
    assert compute_ranking_metrics(scored_df).first().roc_area == pytest.approx(
        roc_auc, abs=1e-3
    )


def test_submarket_clusters_are_compact_and_converged(spark, sample_tables):
    data_dir = sample_tables("0.01")
    feature_cols = list(submarkets.CLUSTER_FEATURES)
    clustered_pdf = to_pandas(models.cluster_submarkets(spark, data_dir)).merge(
        to_pandas(load_sales_with_metrics(spark, data_dir))
    )
    scaled_pdf = (
        clustered_pdf[feature_cols] - clustered_pdf[feature_cols].mean()
    ) / clustered_pdf[feature_cols].std(ddof=0)
    centroids = scaled_pdf.groupby(clustered_pdf.submarket).mean()
    squared_distances = (
        (scaled_pdf.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == list(range(8))
    assert (squared_distances.argmin(axis=1) == clustered_pdf.submarket).mean() >= 0.97
    assert (
        squared_distances[np.arange(len(clustered_pdf)), clustered_pdf.submarket].sum()
        <= 0.4 * (scaled_pdf**2).to_numpy().sum()
    )
    assert sum(
        row.sold_records for row in models.submarket_profiles(spark, data_dir).collect()
    ) == len(clustered_pdf)


def test_submarkets_do_not_depend_on_partitioning(spark, sample_tables):
    homes_df, _ = load_analysis_set(
        spark, sample_tables("0.01"), ["row_id", *submarkets.CLUSTER_FEATURES]
    )
    partitioned_dfs = (
        homes_df,
        homes_df.repartition(3),
        homes_df.repartition(11, "row_id"),
    )
    first, *others = (
        sorted(collect_tuples(submarkets.with_submarket(df), "row_id", "submarket"))
        for df in partitioned_dfs
    )
    assert others == [first, first]


def test_price_model_handles_high_cardinality_subtypes(spark):
    prices = {f"Type {i}": 100_000 * 1.1**i for i in range(30)}
    overrides = [
        {"property_sub_type": name, "close_price": str(price)}
        for name, price in prices.items()
    ]
    train_df = build_sales_with_metrics(spark, *overrides * 60)
    predictions_df = fit_price_model(train_df).predict(
        build_sales_with_metrics(spark, *overrides), "estimate"
    )
    assert dict(
        collect_tuples(predictions_df, "property_sub_type", "estimate")
    ) == pytest.approx(prices, rel=0.08)


def test_roc_auc_equals_fraction_of_correctly_ranked_pairs(spark, either_plan):
    rng = np.random.default_rng(3)
    probabilities = 0.5 + rng.integers(0, 150, 400) * 1e-9
    is_above = rng.random(400) < 0.4
    scored_df = create_local_dataframe(
        spark,
        zip(probabilities.tolist(), is_above.tolist()),
        "probability double, above_list boolean",
    )
    expected_auc = (
        1 + np.sign(probabilities[is_above, None] - probabilities[~is_above]).mean()
    ) / 2
    assert compute_ranking_metrics(scored_df).first().roc_area == pytest.approx(
        expected_auc, abs=1e-12
    )


def test_county_forecast_beats_naive_last_month_baseline(spark, sample_tables):
    sales_pdf = to_pandas(load_sales_with_metrics(spark, sample_tables("0.1")))
    forecast_pdf = to_pandas(models.forecast_county_sales(spark, sample_tables("0.1")))
    counts = sales_pdf.groupby(["county_or_parish", "yr_mo"]).size().to_dict()
    assert (
        len(forecast_pdf)
        == 6
        * sales_pdf[sales_pdf.close_year.isin([2024, 2025])].county_or_parish.nunique()
    )
    assert list(forecast_pdf.actual_sales) == [
        counts.get(key, 0)
        for key in zip(forecast_pdf.county_or_parish, forecast_pdf.yr_mo)
    ]
    december_sales = [
        counts.get((county, "2025-12"), 0) for county in forecast_pdf.county_or_parish
    ]
    error = (forecast_pdf.actual_sales - forecast_pdf.forecast_sales).abs().sum()
    assert error <= 0.7 * (forecast_pdf.actual_sales - december_sales).abs().sum()


def test_monthly_forecast_applies_seasonality_to_latest_level():
    history = {
        month: (month % 12 + 1) * (10 if month < 12 else 20) for month in range(24)
    }
    assert forecast_monthly_sales(history, range(24, 27)) == pytest.approx(
        {24: 20, 25: 40, 26: 60}
    )


@pytest.mark.parametrize(
    ("query", "changes", "key", "estimate", "limits"),
    [
        (
            models.predict_close_price,
            {"close_price": "7"},
            ["row_id"],
            "predicted_price",
            (0, math.inf),
        ),
        (
            models.predict_sale_above_list,
            {"close_price": "7"},
            ["row_id"],
            "probability",
            (0, 1),
        ),
        (
            models.impute_living_area,
            {"living_area": "7"},
            ["row_id"],
            "estimated_area",
            (0, math.inf),
        ),
        (
            models.forecast_county_sales,
            {"close_date": None},
            ["county_or_parish", "yr_mo"],
            "forecast_sales",
            (0, 99),
        ),
    ],
)
def test_predictions_on_dirty_data_are_in_range_with_no_target_leakage(
    spark, awkward_dir, tmp_path, query, changes, key, estimate, limits
):
    before = collect_tuples(query(spark, awkward_dir), *key, estimate)
    after = collect_tuples(
        query(spark, write_modified_recent_sales(awkward_dir, tmp_path, **changes)),
        *key,
        estimate,
    )
    assert len(before) > 10 and all(limits[0] < row[-1] < limits[1] for row in before)
    original_keys = {row[:-1] for row in before}
    assert_same_rows([row for row in after if row[:-1] in original_keys], before)


def test_models_handle_tiny_or_empty_training_sets(spark):
    single_row_df = build_sales_with_metrics(spark, {})
    unseen_df = build_sales_with_metrics(
        spark, {"county_or_parish": "New", "living_area": None}
    )
    assert fit_price_model(single_row_df).predict(
        unseen_df, "price"
    ).first().price == pytest.approx(500_000)
    assert (
        fit_price_model(single_row_df.limit(0))
        .predict(unseen_df, "price")
        .first()
        .price
        is None
    )
    assert (
        BiddingModel.fit(add_above_list_label(single_row_df))
        .predict(unseen_df)
        .first()
        .probability
        == 1
    )
    assert (
        BiddingModel.fit(add_above_list_label(single_row_df.limit(0)))
        .predict(unseen_df)
        .first()
        .probability
        is None
    )
    assert collect_tuples(
        submarkets.with_submarket(build_sales_with_metrics(spark, {}, {})), "submarket"
    ) == [(0,), (0,)]
    clustered_df = submarkets.with_submarket(
        build_sales_with_metrics(spark, {}, {}, {"close_price": "1"})
    )
    assert clustered_df.select("close_price", "submarket").distinct().count() == 2


def test_injected_anomalies_are_flagged_with_expected_signal(spark, sample_tables):
    sales_df = load_analysis_set(
        spark, sample_tables("0.01"), anomalies.ANOMALY_INPUT_COLUMNS
    ).frame
    complete_pdf = to_pandas(sales_df).drop(columns="waterfront_yn").dropna()
    candidates_pdf = complete_pdf[
        (complete_pdf.city == complete_pdf.city.mode()[0])
        & (complete_pdf.bedrooms_total == 4)
    ]
    median_row_id = candidates_pdf.sort_values("close_price").row_id.iloc[
        len(candidates_pdf) // 2
    ]
    base_sale = sales_df.where(sales_df.row_id == int(median_row_id)).first()
    # Synthetic copies of one existing sale. Each value is plausible alone but anomalous given the other fields.
    overrides_by_signal = {
        "price_for_home": {
            "close_price": base_sale.close_price / 6,
            "list_price": base_sale.close_price / 6,
        },
        "price_for_asking": {"list_price": base_sale.close_price / 2},
        "area_for_rooms": {
            "bedrooms_total": 0.0,
            "bathrooms_total_integer": 1.0,
            "living_area": 3400.0,
        },
        "market_time": {"listing_to_contract_days": 300},
        "closing_time": {"contract_to_close_days": 300},
        "distance_from_city": {
            "latitude": base_sale.latitude + (2 if base_sale.latitude < 37 else -2)
        },
    }
    rows = [
        (base_sale.asDict() | override | {"listing_key": signal}).values()
        for signal, override in overrides_by_signal.items()
    ]
    scored_pdf = to_pandas(
        anomalies.score_anomalies(
            sales_df.union(create_local_dataframe(spark, rows, sales_df.schema))
        )
    )
    injected_pdf = scored_pdf[scored_pdf.listing_key.isin(overrides_by_signal)]
    assert injected_pdf.is_anomaly.all() and list(injected_pdf.main_signal) == list(
        injected_pdf.listing_key
    )
    assert len(scored_pdf) == sales_df.count() + len(overrides_by_signal)
    assert (
        np.isfinite(scored_pdf.anomaly_score).all()
        and scored_pdf.is_anomaly.mean() < 0.05
    )
