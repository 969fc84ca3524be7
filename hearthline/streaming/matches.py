"""Join the sales stream to the listings stream.

Either side can arrive arbitrarily late, so state can never be evicted. A stream-stream join would keep every
row in its state store, with all rows of a hot key in one partition. Instead, previous events are stored in a
narrow Parquet table clustered by join key. Each micro-batch reads only the rows that match its keys and joins
against them, salting the keys that are skewed in that batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hearthline.functions.dates import SECONDS_PER_DAY, days_between, seconds_between
from hearthline.operators.cleaning import cleaned_sales
from hearthline.operators.residential import residential
from hearthline.operators.shaping import filter_not_null, cast_columns
from hearthline.scaling.checkpoints import checkpoint
from hearthline.scaling.joins import salted_join
from hearthline.sources.literals import create_local_dataframe
from hearthline.storage.batch_table import BatchTable
from hearthline.streaming.sinks import StreamOutput, start

MAX_DAYS_TO_CLOSE = 365


def match_listings_to_sales(
    listing_records: DataFrame,
    sold_records: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamOutput:
    """Join Residential listing records to their cleaned sales within a year, appending each pair exactly once."""
    spark = listing_records.sparkSession
    state_table = BatchTable(spark, f"{output_dir}/seen", clustered_by="listing_key")
    matches_table = BatchTable(spark, f"{output_dir}/table")
    events_df = _to_events(
        cast_columns(residential(listing_records)),
        "listing_contract_date",
        "list_price",
        is_sale=False,
    )
    events_df = events_df.union(
        _to_events(
            cleaned_sales(sold_records), "close_date", "close_price", is_sale=True
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = checkpoint(batch_df)
        if state_table.exists():
            prior_df = checkpoint(state_table.read_matching(new_df))
            matches_table.merge(
                _join_events(new_df, prior_df.union(new_df)).union(
                    _join_events(prior_df, new_df)
                ),
                batch_id,
            )
        else:
            matches_table.merge(_join_events(new_df, new_df), batch_id)
        # Commit matches before state, so a batch replayed after a crash cannot write duplicates from its own state.
        state_table.merge(new_df, batch_id)

    def read_output() -> DataFrame:
        if matches_table.exists():
            return matches_table.read()
        empty_df = create_local_dataframe(spark, [], events_df.schema)
        return _join_events(empty_df, empty_df)

    return StreamOutput(
        start(events_df.writeStream.foreachBatch(process_batch), output_dir, interval),
        read_output,
    )


def _to_events(
    df: DataFrame, timestamp_col: str, price_col: str, is_sale: bool
) -> DataFrame:
    return filter_not_null(df, ["listing_key", timestamp_col]).select(
        "listing_key",
        "row_id",
        col(timestamp_col).alias("moment"),
        col(price_col).alias("price"),
        lit(is_sale).alias("is_sale"),
    )


def _join_events(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join the listing events in ``left_df`` to the sale events in ``right_df``."""
    event_columns = ["listing_key", "row_id", "moment", "price"]
    listings_df = left_df.filter(~col("is_sale")).select(*event_columns)
    sales_df = right_df.filter("is_sale").select(*event_columns)
    joined_df = salted_join(
        listings_df.toDF("listing_key", "listing_row_id", "listed", "list_price"),
        sales_df.toDF("listing_key", "sold_row_id", "closed", "close_price"),
        ["listing_key"],
        condition=seconds_between("listed", "closed").between(
            0, MAX_DAYS_TO_CLOSE * SECONDS_PER_DAY
        ),
    )
    days_to_close = days_between("listed", "closed").alias("days_to_close")
    return joined_df.select(
        "listing_row_id",
        "sold_row_id",
        "listing_key",
        days_to_close,
        "list_price",
        "close_price",
    )
