"""Models that estimate a home's price and living area from its other features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, log, log1p, when

from hearthline.functions.dates import month_number
from hearthline.functions.parsing import parse_number
from hearthline.models.inputs import plausible, seasonal_features
from hearthline.models.regression import FittedLogLinear, LogLinearRegression
from hearthline.scaling.checkpoints import snapshot
from hearthline.scaling.joins import join_dimension
from hearthline.scaling.quantiles import exact_medians
from hearthline.schema import COUNTY

# The only columns the models read, apart from the sale price.
HOME_COLUMNS = (
    COUNTY,
    "city",
    "postal_code",
    "property_sub_type",
    "living_area",
    "lot_size_acres",
    "bedrooms_total",
    "bathrooms_total_integer",
    "year_built",
    "garage_spaces",
    "pool_private_yn",
    "waterfront_yn",
    "close_date",
)


def fit_price_model(sales: DataFrame) -> FittedLogLinear:
    """Fit a hedonic model of ``close_price`` on location, size, rooms, age, subtype, amenities and date.

    List prices and days on market are deliberately excluded so that the model can also value unlisted homes.
    """
    log_area = log(plausible("living_area", 150, 30_000))
    building_features = _building_features()
    features = {
        **building_features,
        **seasonal_features("close_date"),
        "area": log_area,
        # Room counts add little signal when the area is known, but serve as a proxy when it is missing.
        "bedrooms_without_area": when(log_area.isNull(), building_features["bedrooms"]),
        "years": plausible(month_number("close_date") / 12 - 2000, 0, 50),
    }
    return LogLinearRegression(
        "close_price", features, "property_sub_type", [COUNTY, "city", "postal_code"]
    ).fit(sales)


def fit_area_model(sales: DataFrame) -> FittedLogLinear:
    """Fit a model of ``living_area``. Price is excluded because it is later compared with the estimated area."""
    building_features = _building_features()
    features = {
        **building_features,
        "bathrooms_without_bedrooms": when(
            building_features["bedrooms"].isNull(), building_features["bathrooms"]
        ),
        "bedrooms_without_bathrooms": when(
            building_features["bathrooms"].isNull(), building_features["bedrooms"]
        ),
    }
    return LogLinearRegression("living_area", features, "property_sub_type").fit(sales)


def price_errors(predictions: DataFrame, train_df: DataFrame) -> DataFrame:
    """Return one row with the median absolute relative error of ``predicted_price`` and of a baseline.

    The baseline predicts the county's median training price, or the overall median for a null or unseen county.
    """
    prices, row_count = snapshot(train_df.select(COUNTY, "close_price"))
    county_medians = exact_medians(
        prices.dropna(), ["close_price"], [COUNTY], row_bound=row_count
    )
    overall_median = exact_medians(
        prices, ["close_price"], row_bound=row_count
    ).scalar()
    errors = join_dimension(
        predictions.dropna(subset="close_price"), county_medians, [COUNTY]
    ).select(
        F.abs(col("predicted_price") / col("close_price") - 1).alias("model_error"),
        F.abs(
            coalesce("median_close_price", overall_median) / col("close_price") - 1
        ).alias("baseline_error"),
    )
    return exact_medians(
        errors, errors.columns, aggregates=[count("*").alias("scored_sales")]
    )


def _building_features() -> dict[str, Column]:
    return {
        "bedrooms": log1p(plausible("bedrooms_total", 0, 30)),
        "bathrooms": log1p(plausible("bathrooms_total_integer", 1, 30)),
        "lot": log(plausible("lot_size_acres", 0.001, 1000)),
        "century_built": (plausible("year_built", 1800, 2100) - 2000) / 100,
        "garage": plausible(parse_number("garage_spaces"), 0, 20),
        "pool": col("pool_private_yn").try_cast("boolean"),
        "waterfront": col("waterfront_yn").try_cast("boolean"),
    }
