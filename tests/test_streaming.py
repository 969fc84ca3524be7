"""Streaming results must match a single batch run, even across micro-batches, restarts and replays."""

import pytest
from pyspark.sql.functions import col
from hearthline.queries.inputs import load_districts, load_rates
from hearthline.sources.tables import read_table, stream_table
from hearthline.streaming import listings, sales
from hearthline.streaming.extracts import load_extracts
from hearthline.streaming.matches import match_listings_to_sales
from tests.support import read_rows, write_rows


class StreamingHarness:
    """Split each streaming source table in ``data_dir`` into four input files and start jobs on them."""

    def __init__(self, spark, data_dir, work_dir):
        self.spark = spark
        self.data_dir = data_dir
        self.inbox = work_dir / "inbox"
        self.output = work_dir / "output"
        self.has_restarted = False

    def deliver(self, *part_indices):
        for table_name in ("sold_records", "listing_records", "extract_lines"):
            (self.inbox / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
            for part_index in part_indices:
                write_rows(
                    self.inbox / f"{table_name}.parquet/{part_index}.parquet",
                    table_name,
                    read_rows(self.data_dir, table_name)[part_index::4],
                )

    def forget_last_batch(self):
        """Delete each checkpoint's last commit to simulate a crash between writing and committing a batch."""
        for commits_dir in self.output.rglob("commits"):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            for path in (
                commits_dir / str(last_batch_id),
                commits_dir / f".{last_batch_id}.crc",
            ):
                path.unlink(missing_ok=True)
        self.has_restarted = True

    def stream(self, table_name):
        return stream_table(
            self.spark,
            str(self.inbox),
            table_name,
            files_per_batch=2 if self.has_restarted else 1,
        )

    def stream_ingest_extracts(self):
        files_df = read_table(self.spark, self.data_dir, "extract_files")
        return load_extracts(
            self.stream("extract_lines"), files_df, str(self.output)
        ).values()

    def stream_clean_sales(self):
        rates = load_rates(self.spark, self.data_dir)
        return sales.clean_arrivals(
            self.stream("sold_records"), rates, str(self.output)
        )

    def stream_county_month_totals(self):
        return [
            sales.aggregate_by_county_month(
                self.stream("sold_records"), str(self.output)
            )
        ]

    def stream_distinct_sales(self):
        return [
            sales.deduplicate_records(self.stream("sold_records"), str(self.output))
        ]

    def stream_outlier_alerts(self):
        is_recent = col("extract_month") >= "202601"
        history_df = read_table(self.spark, self.data_dir, "sold_records").filter(
            ~is_recent
        )
        # Pass an empty history after a restart, so correct alerts must come from the persisted outlier thresholds.
        history_df = history_df.limit(0) if self.has_restarted else history_df
        return [
            sales.alert_on_outliers(
                self.stream("sold_records").filter(is_recent),
                history_df,
                str(self.output),
            )
        ]

    def stream_current_listings(self):
        return [
            listings.track_current_listings(
                self.stream("listing_records"), str(self.output)
            )
        ]

    def stream_district_listings(self):
        districts = load_districts(self.spark, self.data_dir)
        return [
            listings.aggregate_by_district(
                self.stream("listing_records"), districts, str(self.output)
            )
        ]

    def stream_listing_sale_matches(self):
        return [
            match_listings_to_sales(
                self.stream("listing_records"),
                self.stream("sold_records"),
                str(self.output),
            )
        ]


def test_job_with_trigger_interval_keeps_running_and_drops_contact_columns(
    spark, awkward_dir, tmp_path
):
    harness = StreamingHarness(spark, awkward_dir, tmp_path)
    harness.deliver()
    sales_stream = harness.stream("sold_records")
    rates = load_rates(spark, awkward_dir)
    clean_job, quarantine_job = sales.clean_arrivals(
        sales_stream, rates, str(harness.output), interval="1 second"
    )
    try:
        assert clean_job.read().isEmpty()
        write_rows(
            tmp_path / "new.parquet",
            "sold_records",
            read_rows(awkward_dir, "sold_records"),
        )
        (tmp_path / "new.parquet").rename(
            harness.inbox / "sold_records.parquet/new.parquet"
        )
        clean_job.query.processAllAvailable()
        assert not clean_job.read().isEmpty()
        assert "list_agent_email" not in clean_job.read().columns
    finally:
        clean_job.query.stop()
        quarantine_job.query.stop()
