"""Log-linear regression on a home's numeric features, with shrinkage estimates of category and location effects.

There are few numeric features, so their normal equations are aggregated in one pass. Categories and locations may
have too high a cardinality for that; their effects are group means of the residuals, stored as lookup tables.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
)

from hearthline.models.inputs import Terms, to_feature_columns
from hearthline.operators.shaping import filter_not_null
from hearthline.scaling.checkpoints import checkpoint, checkpoint_with_metrics
from hearthline.scaling.joins import Dimension, join_dimension

# Minimal regularization to keep the normal equations solvable with constant or collinear features.
RIDGE_PENALTY = 1e-4
# Log-scale residuals are clipped to this magnitude to limit an outlier's influence on location effects.
MAX_RESIDUAL = 1.0


@dataclass(frozen=True)
class PlaceEffects:
    """Additive group effects, with one lookup table per grouping column. Null or unseen keys contribute zero."""

    tables: tuple[Dimension, ...]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        residual: Column,
        group_cols: Sequence[str],
        prior_rows: float,
    ) -> "PlaceEffects":
        """Fit effects to ``residual`` for each of ``group_cols`` in turn, ordered from coarsest to finest.

        Each group mean is smoothed with ``prior_rows`` pseudo-observations of zero effect, so a group with few
        sales shrinks toward its parent group.
        """
        if not group_cols:
            return cls(())
        residuals_df = checkpoint(
            df.groupBy(*group_cols).agg(
                count("*").alias("_rows"), F.sum(residual).alias("_left")
            )
        )
        effect = F.sum("_left") / (F.sum("_rows") + prior_rows)
        tables = []
        for group_col in group_cols:
            effects_df = (
                residuals_df.dropna(subset=group_col)
                .groupBy(group_col)
                .agg(effect.alias("_effect"))
            )
            tables.append(Dimension.measure(effects_df, [group_col]))
            explained = col("_rows") * coalesce("_effect", lit(0.0))
            residuals_df = (
                tables[-1]
                .attach(residuals_df)
                .withColumn("_left", col("_left") - explained)
                .drop("_effect")
            )
        return cls(tuple(tables))

    def attach(self, df: DataFrame, output_col: str) -> DataFrame:
        """Join the lookup tables and add the sum of each row's effects as ``output_col``."""
        df = df.withColumn(output_col, lit(0.0))
        for table in self.tables:
            df = (
                table.attach(df)
                .withColumn(output_col, col(output_col) + coalesce("_effect", lit(0.0)))
                .drop("_effect")
            )
        return df


@dataclass(frozen=True)
class LogLinearRegression:
    """Estimator for a log-linear model of the positive-valued column ``target``."""

    target: str
    numbers: Mapping[str, Column]
    category: str
    places: Sequence[str] = ()
    prior_rows: float = 3.0

    def fit(self, df: DataFrame) -> "FittedLogLinear":
        """Fit the model on the rows of ``df`` that have a target value."""
        feature_columns = to_feature_columns(self.numbers)
        labeled_df = filter_not_null(
            df.withColumn("label", log(self.target)), ["label"]
        ).withColumns(feature_columns)
        train_df, metrics = checkpoint_with_metrics(
            labeled_df.select("label", *feature_columns, self.category, *self.places),
            lowest=F.min("label"),
            highest=F.max("label"),
        )
        if metrics["lowest"] is None:
            return FittedLogLinear(
                {}, PlaceEffects(()), PlaceEffects(()), lit(None).cast("double")
            )
        linear_predictor = self._fit_traits(train_df, Terms.of(feature_columns))
        category_effects = PlaceEffects.fit(
            train_df, col("label") - linear_predictor, [self.category], self.prior_rows
        )
        base_prediction = linear_predictor + col("_category")
        residual = _clamp(col("label") - base_prediction, -MAX_RESIDUAL, MAX_RESIDUAL)
        location_effects = PlaceEffects.fit(
            category_effects.attach(train_df, "_category"),
            residual,
            self.places,
            self.prior_rows,
        )
        prediction = exp(
            _clamp(
                base_prediction + col("_place"), metrics["lowest"], metrics["highest"]
            )
        )
        return FittedLogLinear(
            feature_columns, category_effects, location_effects, prediction
        )

    def _fit_traits(self, train_df: DataFrame, terms: Terms) -> Column:
        """Fit feature coefficients on data demeaned by category, so that they do not absorb category effects."""
        names = [f"term_{index}" for index in range(len(terms.columns))]
        terms_df = train_df.select(self.category, "label", *terms.columns).toDF(
            "category", "label", *names
        )
        means_df = terms_df.groupBy("category").agg(
            *[avg(name).alias(f"mean_{name}") for name in ("label", *names)]
        )
        label, *demeaned_terms = (
            expr(f"{name} - mean_{name}") for name in ("label", *names)
        )
        demeaned_df = join_dimension(terms_df, means_df, ["category"]).select(
            label.alias("label"), Terms(tuple(demeaned_terms)).vector()
        )
        linear_predictor = terms.weighted_by(
            LinearRegression(solver="normal", regParam=RIDGE_PENALTY).fit(demeaned_df)
        )
        return (
            linear_predictor
            + train_df.agg(avg(col("label") - linear_predictor)).first()[0]
        )


@dataclass(frozen=True)
class FittedLogLinear:
    """Model fitted by :class:`LogLinearRegression`."""

    inputs: Mapping[str, Column]
    categories: PlaceEffects
    places: PlaceEffects
    estimate: Column

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``, clipped to the training range, or null if the training set was empty."""
        features_df = self.places.attach(
            self.categories.attach(df, "_category"), "_place"
        ).withColumns(self.inputs)
        return features_df.select(*df.columns, self.estimate.alias(output_col))


def _clamp(value: Column, low: float, high: float) -> Column:
    return greatest(least(value, lit(high)), lit(low))
