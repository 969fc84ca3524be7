"""Queries that train models on historical cleaned sales and evaluate them on later, held-out sales."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from hearthline.functions.columns import flag
from hearthline.functions.dates import month_number, parse_month_number
from hearthline.models import anomalies, bidding, submarkets, valuation
from hearthline.models.forecast import forecast_sales
from hearthline.operators.shaping import filter_without_pushdown
from hearthline.plans.outputs import log_report
from hearthline.queries.inputs import (
    FIRST_MONTH,
    LAST_HISTORY_MONTH,
    load_analysis_set,
    load_sales_with_metrics,
    load_sales,
)
from hearthline.scaling.checkpoints import checkpoint


def predict_close_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual price of each holdout sale, and log the model and baseline errors."""
    predictions_df, errors_df = _predict_prices(spark, data_dir)
    log_report("Price model", errors_df)
    return predictions_df.drop("county_or_parish")


def price_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the price model's median error on the holdout sales with a county-median baseline."""
    return _predict_prices(spark, data_dir)[1]


def predict_sale_above_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout sale's probability, as of contract signing, of closing above list price. Log the ROC AUC."""
    predictions_df = checkpoint(_predict_above_list(spark, data_dir))
    log_report("Bidding model", bidding.compute_ranking_metrics(predictions_df))
    return predictions_df


def bidding_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bidding model's ranking and calibration metrics on the holdout sales."""
    return bidding.compute_ranking_metrics(_predict_above_list(spark, data_dir))


def impute_living_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing living areas, and also predict the area of holdout and undated sales for validation."""
    sales_df = load_sales(spark, data_dir)
    is_training_row = flag(_is_training_period()) & col("living_area").isNotNull()
    model = valuation.fit_area_model(filter_without_pushdown(sales_df, is_training_row))
    predictions_df = model.predict(
        filter_without_pushdown(sales_df, ~is_training_row), "estimated_area"
    )
    return predictions_df.select("row_id", "living_area", "estimated_area")


def cluster_submarkets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the analysis set into eight submarkets by location, price and size. Log centroids and cluster sizes."""
    clustered_df = _cluster_sales(spark, data_dir)
    log_report("Submarkets", submarkets.summarize_submarkets(clustered_df))
    return clustered_df.select("row_id", "submarket")


def submarket_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the location, price, home size and sales count of each of the eight submarkets."""
    return submarkets.summarize_submarkets(_cluster_sales(spark, data_dir))


def forecast_county_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual sales by county for the six months after the training period."""
    return forecast_sales(load_sales(spark, data_dir), FIRST_MONTH, LAST_HISTORY_MONTH)


def score_sale_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score from price, size, timing and location for each sale within the IQR bounds."""
    sales_df, _ = load_analysis_set(spark, data_dir, anomalies.ANOMALY_INPUT_COLUMNS)
    return anomalies.score_anomalies(sales_df)


def _is_training_period() -> Column:
    return month_number("close_date") <= parse_month_number(LAST_HISTORY_MONTH)


def _predict_prices(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    sales_df = checkpoint(
        load_sales(spark, data_dir).select(
            "row_id", "close_price", *valuation.HOME_COLUMNS
        )
    )
    train_df = sales_df.filter(_is_training_period())
    scored_df = valuation.fit_price_model(train_df).predict(
        sales_df.filter(~_is_training_period()), "predicted_price"
    )
    predictions_df = checkpoint(
        scored_df.select("row_id", "county_or_parish", "close_price", "predicted_price")
    )
    return predictions_df, valuation.price_errors(predictions_df, train_df)


def _predict_above_list(spark: SparkSession, data_dir: str) -> DataFrame:
    labeled_df = bidding.add_above_list_label(load_sales_with_metrics(spark, data_dir))
    model = bidding.BiddingModel.fit(
        filter_without_pushdown(labeled_df, _is_training_period())
    )
    return model.predict(
        filter_without_pushdown(labeled_df, ~_is_training_period())
    ).select("row_id", "above_list", "probability")


def _cluster_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    sales_df, _ = load_analysis_set(
        spark, data_dir, ["row_id", *submarkets.CLUSTER_FEATURES]
    )
    return submarkets.with_submarket(sales_df)
