"""Predict the probability that a home closes above its original list price, using data known at contract signing."""

from dataclasses import dataclass

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    exp,
    lit,
    log,
    log1p,
    try_divide,
)

from hearthline.functions.arithmetic import guarded_ratio
from hearthline.functions.columns import built_once
from hearthline.models.inputs import (
    Terms,
    to_feature_columns,
    plausible,
    seasonal_features,
)
from hearthline.models.regression import PlaceEffects
from hearthline.operators.shaping import filter_not_null
from hearthline.scaling.checkpoints import checkpoint, checkpoint_with_metrics
from hearthline.scaling.ordering import with_running_sum
from hearthline.schema import COUNTY

# The only columns the model reads at scoring time.
SIGNING_COLUMNS = (
    COUNTY,
    "list_price",
    "original_list_price",
    "listing_contract_date",
    "purchase_contract_date",
    "days_on_market",
)
COUNTY_PRIOR_SALES = 20


def add_above_list_label(sales: DataFrame) -> DataFrame:
    """Filter to sales with a close date and a price ratio, and add the ``above_list`` label."""
    complete_sales = filter_not_null(sales, ["close_date", "price_ratio"])
    return complete_sales.withColumn(
        "above_list", col("close_price") > col("original_list_price")
    )


@dataclass(frozen=True)
class BiddingModel:
    """Logistic regression that falls back to the base rate ``share`` if training data has fewer than two classes."""

    share: float | None
    counties: PlaceEffects | None = None
    log_odds: Column | None = None

    @classmethod
    def fit(cls, sales: DataFrame) -> "BiddingModel":
        """Fit the model on sales labeled by :func:`add_above_list_label`."""
        label = col("above_list").cast("double").alias("label")
        train_df, metrics = checkpoint_with_metrics(
            sales.select(label, *SIGNING_COLUMNS), share=avg("label")
        )
        if metrics["share"] in (None, 0.0, 1.0):
            return cls(metrics["share"])
        county_effects = PlaceEffects.fit(
            train_df, col("label") - metrics["share"], [COUNTY], COUNTY_PRIOR_SALES
        )
        terms = Terms.of(_feature_columns())
        features_df = _with_features(train_df, county_effects).select(
            "label", terms.vector()
        )
        # With so few features, Newton's method converges in far fewer iterations than a gradient method.
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, tol=1e-2
        ).fit(checkpoint(features_df))
        return cls(metrics["share"], county_effects, terms.weighted_by(regression))

    def predict(self, sales: DataFrame) -> DataFrame:
        """Add a ``probability`` column, which is null only if the training set was empty."""
        if self.log_odds is None:
            return sales.withColumn("probability", lit(self.share).cast("double"))
        probability = 1 / (1 + exp(-self.log_odds))
        return _with_features(sales, self.counties).select(
            *sales.columns, probability.alias("probability")
        )


def compute_ranking_metrics(predictions: DataFrame) -> DataFrame:
    """Return one row with the exact ROC AUC, the mean predicted probability and the observed positive rate."""
    counts_by_score = predictions.groupBy("probability").agg(
        count_if("above_list").alias("above"),
        count_if(~col("above_list")).alias("others"),
        F.sum("probability").alias("expected"),
    )
    positives = col("above")
    negatives = col("others")
    negatives_below = col("others_so_far") - negatives / 2
    total_count = F.sum(positives + negatives)
    return with_running_sum(
        counts_by_score, ["probability"], "others", "others_so_far"
    ).agg(
        coalesce(total_count, lit(0)).alias("scored_sales"),
        try_divide(
            F.sum(positives * negatives_below),
            F.sum(positives).cast("double") * F.sum(negatives),
        ).alias("roc_area"),
        try_divide(F.sum("expected"), total_count).alias("mean_probability"),
        try_divide(F.sum(positives), total_count).alias("share_above_list"),
    )


def _with_features(sales: DataFrame, county_effects: PlaceEffects) -> DataFrame:
    return county_effects.attach(sales, "_county").withColumns(_feature_columns())


@built_once
def _feature_columns() -> dict[str, Column]:
    price_change = log(
        plausible(guarded_ratio("list_price", "original_list_price"), 0.5, 2)
    )
    features = {
        **seasonal_features(
            coalesce("purchase_contract_date", "listing_contract_date")
        ),
        "county": col("_county"),
        "days_on_market": log1p(plausible("days_on_market", 0, 3650)),
        "price_change": price_change,
        "price_cut": col("list_price") < col("original_list_price"),
        "price_raised": col("list_price") > col("original_list_price"),
    }
    return to_feature_columns(features)
