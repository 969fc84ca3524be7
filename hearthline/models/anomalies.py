"""Multivariate anomaly detection for sales whose fields are individually plausible but mutually inconsistent.

Each signal compares a field with the value expected from the sale's other fields, and is standardized to a
robust z-score over all sales. The anomaly score is the Euclidean norm of the z-scores.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    sqrt,
    struct,
    when,
)

from hearthline.analytics.sketches import approx_quantiles, prepare_sketch_input
from hearthline.functions.arithmetic import guarded_ratio
from hearthline.functions.coordinates import haversine_metres, usable_coordinates
from hearthline.models.valuation import HOME_COLUMNS, fit_area_model, fit_price_model
from hearthline.scaling.checkpoints import checkpoint
from hearthline.scaling.joins import join_dimension

ANOMALY_INPUT_COLUMNS = (
    "row_id",
    "listing_key",
    *HOME_COLUMNS,
    "close_price",
    "list_price",
    "days_on_market",
    "listing_to_contract_days",
    "contract_to_close_days",
    "latitude",
    "longitude",
)
ANOMALY_THRESHOLD = 6.0
MIN_SALES_FOR_CITY_CENTRE = 5

# Minimum spread per signal, in its own units, so that near-constant signals do not inflate small deviations.
_MIN_SPREAD_BY_SIGNAL = {
    "price_for_home": 0.02,
    "area_for_rooms": 0.02,
    "price_for_asking": 0.02,
    "market_time": 7.0,
    "closing_time": 3.0,
    "distance_from_city": 0.1,
}
# The median and the quantiles one standard deviation either side of it in a normal distribution.
_ONE_SIGMA_QUANTILES = (0.1587, 0.5, 0.8413)
_RANK_ERROR = 0.005


def score_anomalies(
    sales_df: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return one row per sale with a ``<signal>_z`` column per signal, ``anomaly_score`` and ``main_signal``.

    ``sales_df`` must contain :data:`ANOMALY_INPUT_COLUMNS` and is scanned several times. A signal with missing
    inputs is null and does not contribute to the score. ``is_anomaly`` flags scores above ``threshold``.
    """
    enriched_df = fit_price_model(sales_df).predict(sales_df, "expected_price")
    enriched_df = fit_area_model(sales_df).predict(enriched_df, "expected_area")
    enriched_df = join_dimension(enriched_df, _compute_city_centres(sales_df), ["city"])
    signals = _build_anomaly_signals()
    signals_df = checkpoint(
        enriched_df.select(
            "row_id", "listing_key", *[signals[name].alias(name) for name in signals]
        )
    )

    quantile_exprs = [
        approx_quantiles(name, _ONE_SIGMA_QUANTILES, _RANK_ERROR).alias(name)
        for name in signals
    ]
    quantiles = prepare_sketch_input(signals_df, *signals).agg(*quantile_exprs).first()
    z_scores = {}
    for name in signals:
        low, median, high = quantiles[name] or (0.0, 0.0, 0.0)
        z_scores[name] = (col(name) - median) / max(
            (high - low) / 2, _MIN_SPREAD_BY_SIGNAL[name]
        )
    abs_z_scores = {
        name: coalesce(F.abs(z_score), lit(0.0)) for name, z_score in z_scores.items()
    }
    score = sqrt(sum(abs_z * abs_z for abs_z in abs_z_scores.values()))
    top_signal = greatest(
        *[
            struct(abs_z.alias("size"), lit(name).alias("name"))
            for name, abs_z in abs_z_scores.items()
        ]
    )
    return signals_df.select(
        "row_id",
        "listing_key",
        *[z_score.alias(f"{name}_z") for name, z_score in z_scores.items()],
        score.alias("anomaly_score"),
        when(score > 0, top_signal["name"]).alias("main_signal"),
        (score > threshold).alias("is_anomaly"),
    )


def _build_anomaly_signals() -> dict[str, Column]:
    metres_from_centre = haversine_metres(
        *map(col, ("longitude", "latitude", "city_longitude", "city_latitude"))
    )
    return {
        "price_for_home": log("close_price") - log("expected_price"),
        "area_for_rooms": log("living_area") - log("expected_area"),
        "price_for_asking": log(guarded_ratio("close_price", "list_price")),
        "market_time": col("listing_to_contract_days") - col("days_on_market"),
        "closing_time": col("contract_to_close_days").cast("double"),
        "distance_from_city": when(
            usable_coordinates(), sqrt(metres_from_centre / 1000)
        ),
    }


def _compute_city_centres(sales_df: DataFrame) -> DataFrame:
    median_exprs = [
        approx_quantiles(axis, 0.5, _RANK_ERROR).alias(f"city_{axis}")
        for axis in ("longitude", "latitude")
    ]
    geocoded_df = prepare_sketch_input(
        sales_df.filter(usable_coordinates()).dropna(subset="city"),
        "city",
        "longitude",
        "latitude",
    )
    cities_df = geocoded_df.groupBy("city").agg(
        count("*").alias("sales"), *median_exprs
    )
    return cities_df.filter(col("sales") >= MIN_SALES_FOR_CITY_CENTRE).drop("sales")
