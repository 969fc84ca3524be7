"""Feature engineering for the linear models, which tolerate missing, out-of-range and unseen values."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    cos,
    dayofyear,
    isnull,
    lit,
    sin,
    when,
)

from hearthline.functions.columns import ColumnOrName, built_once, column

FEATURES_COLUMN = "features"


@built_once
def plausible(value: ColumnOrName, low: float, high: float) -> Column:
    """Return ``value``, or null if it is out of range, so that data entry errors are treated as missing."""
    value = column(value)
    return when(value.between(low, high), value)


def seasonal_features(date_col: ColumnOrName) -> dict[str, Column]:
    """Encode the day of year as cyclical sine and cosine features."""
    angle = dayofyear(column(date_col)) * (2 * math.pi / 365.25)
    return {"season_sine": sin(angle), "season_cosine": cos(angle)}


def to_feature_columns(features: Mapping[str, Column]) -> dict[str, Column]:
    """Cast ``features`` to double and prefix their names to avoid collisions with source columns."""
    return {
        f"_input_{name}": feature.cast("double") for name, feature in features.items()
    }


@dataclass(frozen=True)
class Terms:
    """The terms of a linear model, as non-null expressions over the columns from :func:`to_feature_columns`."""

    columns: tuple[Column, ...]

    @classmethod
    def of(cls, feature_columns: Mapping[str, Column]) -> "Terms":
        """Zero-fill each feature and add a missing-value indicator, so that the model learns the imputed value."""
        values = [coalesce(name, lit(0.0)) for name in feature_columns]
        return cls(
            (*values, *[isnull(name).cast("double") for name in feature_columns])
        )

    def vector(self) -> Column:
        """Assemble the terms into MLlib's ``features`` vector column."""
        return array_to_vector(array(*self.columns)).alias(FEATURES_COLUMN)

    def weighted_by(self, model) -> Column:
        """Return a fitted MLlib regression's linear predictor as a native expression, so scoring needs no UDF."""
        weights = zip(self.columns, model.coefficients.toArray().tolist(), strict=True)
        return sum(
            (term * weight for term, weight in weights if weight), lit(model.intercept)
        )
