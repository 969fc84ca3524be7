"""Streaming jobs for raw sold records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, min_by, struct, when

from hearthline.functions.columns import column, content_digest
from hearthline.functions.dates import month_key
from hearthline.operators.cleaning import (
    cleaned_sales,
    drop_contact_columns,
    is_invalid,
    with_quality_flags,
)
from hearthline.operators.features import with_market_metrics
from hearthline.operators.outliers import Fence, Fences, as_double, compute_fences
from hearthline.operators.rates import with_monthly_rate
from hearthline.operators.residential import residential
from hearthline.operators.shaping import (
    build_report,
    filter_without_pushdown,
    filter_not_null,
    cast_columns,
)
from hearthline.scaling.checkpoints import checkpoint
from hearthline.scaling.joins import join_dimension
from hearthline.schema import RATE, data_columns
from hearthline.sources.literals import create_local_dataframe
from hearthline.storage.batch_table import BatchTable
from hearthline.storage.releases import current_release, new_release
from hearthline.streaming.sinks import (
    StreamOutput,
    append_rows,
    upsert_aggregates,
    start,
)

CLEAN = "clean"
NO_RATE = "no_rate"
INVALID = "invalid"


def clean_arrivals(
    sold_records: DataFrame,
    rates_df: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> tuple[StreamOutput, StreamOutput]:
    """Cast Residential sales, add monthly rates and quality flags, and return the clean and quarantine outputs.

    A sale that fails validation or has no monthly rate is quarantined with the reason in ``outcome``, and never
    fails the stream.
    """
    enriched_df = with_monthly_rate(
        cast_columns(residential(sold_records)), checkpoint(rates_df)
    )
    outcome = (
        when(is_invalid(), INVALID).when(col(RATE).isNull(), NO_RATE).otherwise(CLEAN)
    )
    classified_df = drop_contact_columns(
        with_market_metrics(with_quality_flags(enriched_df))
    ).withColumn("outcome", outcome)
    is_clean = col("outcome") == CLEAN
    return (
        append_rows(
            filter_without_pushdown(classified_df, is_clean),
            f"{output_dir}/clean",
            interval,
        ),
        append_rows(
            filter_without_pushdown(classified_df, ~is_clean),
            f"{output_dir}/quarantine",
            interval,
        ),
    )


def aggregate_by_county_month(
    sold_records: DataFrame, output_dir: str, interval: str | None = None
) -> StreamOutput:
    """Upsert aggregates of cleaned sales per county and closing month, including arbitrarily late sales."""
    aggregates_df = (
        filter_not_null(cleaned_sales(sold_records), ["close_date"])
        .groupBy("county_or_parish", month_key("close_date").alias("yr_mo"))
        .agg(
            count("*").alias("sold_records"),
            F.sum("close_price").alias("dollar_volume"),
            F.max("close_price").alias("max_close_price"),
            avg("days_on_market").alias("mean_days_on_market"),
        )
    )
    return upsert_aggregates(
        aggregates_df, ["county_or_parish", "yr_mo"], output_dir, interval
    )


def deduplicate_records(
    sold_records: DataFrame, output_dir: str, interval: str | None = None
) -> StreamOutput:
    """Deduplicate the stream by content, appending the first occurrence of each record.

    Duplicates within a micro-batch are reduced map-side before its single shuffle. The only state is the content
    hash stored with each record, which is also the table's clustering key.
    """
    spark = sold_records.sparkSession
    table = BatchTable(spark, f"{output_dir}/table", clustered_by="_content")
    hashed_df = sold_records.withColumn(
        "_content", content_digest(data_columns(sold_records))
    )

    def append_new_records(batch_df: DataFrame, batch_id: int) -> None:
        first_record = min_by(struct(*map(column, sold_records.columns)), "row_id")
        deduped_df = (
            batch_df.groupBy("_content")
            .agg(first_record.alias("_first"))
            .select("_first.*", "_content")
        )
        if table.exists():
            deduped_df = checkpoint(deduped_df)
            deduped_df = join_dimension(
                deduped_df,
                table.read_matching(deduped_df).select("_content"),
                ["_content"],
                "left_anti",
            )
        table.merge(deduped_df, batch_id)

    def read_output() -> DataFrame:
        return (
            table.read().drop("_content")
            if table.exists()
            else create_local_dataframe(spark, [], sold_records.schema)
        )

    return StreamOutput(
        start(
            hashed_df.writeStream.foreachBatch(append_new_records), output_dir, interval
        ),
        read_output,
    )


def alert_on_outliers(
    sold_records: DataFrame,
    history_df: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamOutput:
    """Append an alert for each field of an incoming cleaned sale that falls outside its IQR fences.

    The fences are computed from the raw records in ``history_df`` on the first run and persisted across restarts.
    """
    alert_specs = [
        {
            "row_id": col("row_id"),
            "field_name": name,
            "listing_key": col("listing_key"),
            "field_value": col(name),
            "lower": as_double(fence.lower),
            "upper": as_double(fence.upper),
        }
        for name, fence in _load_or_compute_fences(
            history_df, f"{output_dir}/fences"
        ).items()
    ]
    is_low = col("field_value") < col("lower")
    is_high = col("field_value") > col("upper")
    violation_columns = {
        "side": when(is_low, "low").otherwise("high"),
        "fence": when(is_low, col("lower")).otherwise(col("upper")),
    }
    alerts_df = (
        build_report(cleaned_sales(sold_records), alert_specs)
        .filter(is_low | is_high)
        .withColumns(violation_columns)
    )
    return append_rows(alerts_df.drop("lower", "upper"), output_dir, interval)


def _load_or_compute_fences(history_df: DataFrame, location: str) -> Fences:
    release = current_release(history_df.sparkSession, location)
    if release is None:
        with new_release(history_df.sparkSession, location) as release:
            fences = compute_fences(cleaned_sales(history_df))
            release.details["quartiles"] = {
                name: [fence.q1, fence.q3] for name, fence in fences.items()
            }
    return {
        name: Fence(*quartiles)
        for name, quartiles in release.details["quartiles"].items()
    }
