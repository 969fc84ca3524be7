"""Exactly-once streaming sinks."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hearthline.scaling.ordering import latest_per_key
from hearthline.sources.literals import create_local_dataframe
from hearthline.storage.batch_table import BatchTable


@dataclass(frozen=True)
class StreamOutput:
    """A running streaming ``query`` and a function to ``read`` its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def drain(self) -> DataFrame:
        """Wait for an ``availableNow`` query (one started without an interval) to finish, then read its table."""
        self.query.awaitTermination()
        return self.read()


def start(
    writer: DataStreamWriter, location: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or processes all available data and stops if none is given."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{location}/progress")
        .trigger(**trigger)
        .start()
    )


def append_rows(
    stream_df: DataFrame, location: str, interval: str | None = None
) -> StreamOutput:
    """Append ``stream_df`` to a Parquet table. The sink's commit log hides files from uncommitted batches."""
    path = f"{location}/table"
    query = start(
        stream_df.writeStream.format("parquet").option("path", path), location, interval
    )
    return StreamOutput(
        query,
        lambda: stream_df.sparkSession.read.schema(stream_df.schema).parquet(path),
    )


def upsert_rows(
    stream_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    location: str,
    interval: str | None = None,
) -> StreamOutput:
    """Upsert each micro-batch of ``stream_df`` into a keyed :class:`BatchTable`, adding a ``batch_id`` column."""
    spark = stream_df.sparkSession
    table = BatchTable(spark, f"{location}/table", merge_fn)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.merge(
            batch_df.withColumn("batch_id", lit(batch_id).cast("long")), batch_id
        ):
            # A replayed batch is already committed, but must still run so that an aggregation can restore its state.
            batch_df.write.format("noop").mode("append").save()

    def read_output() -> DataFrame:
        return (
            table.read().select(*stream_df.columns)
            if table.exists()
            else create_local_dataframe(spark, [], stream_df.schema)
        )

    return StreamOutput(
        start(
            stream_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
            location,
            interval,
        ),
        read_output,
    )


def upsert_aggregates(
    aggregates_df: DataFrame,
    keys: list[str],
    location: str,
    interval: str | None = None,
) -> StreamOutput:
    """Upsert a streaming aggregation by ``keys``. Each micro-batch writes only the groups that changed."""
    return upsert_rows(
        aggregates_df,
        lambda df: latest_per_key(df, keys, "batch_id"),
        location,
        interval,
    )
