"""Test release publishing and the tables stored in releases."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, raise_error, when

from hearthline.errors import MissingInputError
from hearthline.plans.upkeep import (
    REJECTED_SALES,
    CurrentSalesTable,
    export_sales,
    quarantine_sales,
    sync_sold_months,
)
from hearthline.scaling.ordering import latest_per_key
from hearthline.sources import filesystem
from hearthline.sources.literals import create_local_dataframe
from hearthline.storage.batch_table import BatchTable
from hearthline.storage.monthly_table import MonthlyTable
from hearthline.storage.releases import current_release, new_release, require_release
from tests.support import get_physical_plan, sales, table, collect_tuples


def publish(df, location):
    with new_release(df.sparkSession, location) as release:
        release.write_table("rows", df)


def with_failing_column(df, column):
    """Return ``df`` with ``column`` set to raise an error when a non-null value is evaluated."""
    return df.withColumn(
        column,
        when(isnull(column), col(column)).otherwise(raise_error("made-up failure")),
    )


def test_rerun_overwrites_output(spark, tmp_path):
    with pytest.raises(MissingInputError, match=str(tmp_path)):
        require_release(spark, str(tmp_path))
    publish(spark.range(5), str(tmp_path))
    publish(spark.range(2), str(tmp_path))
    assert require_release(spark, str(tmp_path)).read_table("rows").count() == 2


def test_failed_run_leaves_only_previous_output(spark, tmp_path):
    publish(spark.range(5), str(tmp_path))
    with pytest.raises(Exception, match="made-up failure"):
        publish(with_failing_column(spark.range(9), "id"), str(tmp_path))
    assert sorted(path.name for path in tmp_path.glob("[!.]*")) == [
        "_PUBLISHED",
        "rows.parquet",
    ]
    assert require_release(spark, str(tmp_path)).read_table("rows").count() == 5


def test_export_reruns_leave_no_duplicate_rows_or_stale_files(spark, tmp_path):
    def get_file_sizes():
        return {
            path.relative_to(tmp_path): path.stat().st_size
            for path in tmp_path.rglob("*")
            if path.is_file()
        }

    export_sales(spark.range(0, 90, 1, 3), str(tmp_path))
    (tmp_path / "notes.txt").write_text("mine")
    initial_file_sizes = get_file_sizes()
    for row_count, num_partitions in ((10, 1), (90, 3)):
        export_sales(spark.range(0, row_count, 1, num_partitions), str(tmp_path))
        exported_df = spark.read.csv(str(tmp_path / "sales.csv"), header=True)
        assert sorted(int(row.id) for row in exported_df.collect()) == list(
            range(row_count)
        )
    with pytest.raises(Exception, match="made-up failure"):
        export_sales(with_failing_column(spark.range(9), "id"), str(tmp_path))
    assert get_file_sizes() == initial_file_sizes


def test_interrupted_overwrite_is_treated_as_unpublished(spark, tmp_path, monkeypatch):
    def fail_on_second_part(
        session, source, target, original_replace=filesystem.replace
    ):
        if target == f"{tmp_path}/rows.parquet/part-000001.parquet":
            raise OSError("made-up failure")
        original_replace(session, source, target)

    publish(spark.range(0, 6, 1, 3), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        patch.setattr(filesystem, "replace", fail_on_second_part)
        publish(spark.range(10, 16, 1, 3), str(tmp_path))
    assert current_release(spark, str(tmp_path)) is None
    publish(spark.range(0, 2, 1, 1), str(tmp_path))
    assert require_release(spark, str(tmp_path)).read_table("rows").count() == 2


def test_uncommitted_release_is_neither_read_nor_deleted(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path))
    batch_table.merge(spark.range(5))
    spark.range(1).write.parquet(str(tmp_path / "release-000002/rows.parquet"))
    assert batch_table.parts() == [1]
    batch_table.merge(spark.range(3))
    assert (batch_table.parts(), batch_table.read().count()) == ([1, 3], 8)
    assert (tmp_path / "release-000002/rows.parquet").exists()


def test_owned_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        filesystem.OwnedFolder(spark, str(tmp_path))


def test_keyed_table_skips_replayed_batches_and_compacts_parts(spark, tmp_path):
    batch_table = BatchTable(
        spark,
        str(tmp_path),
        lambda df: latest_per_key(df, ["key"], n=F.sum("n")),
        max_parts=2,
    )
    for batch_id in (0, 1, 1, 2, 3, 3):
        rows = [("all", batch_id, 1), (f"only {batch_id}", batch_id, 1)]
        batch_table.merge(
            create_local_dataframe(spark, rows, "key string, row_id long, n long"),
            batch_id,
        )
    assert sorted(collect_tuples(batch_table.read())) == [
        ("all", 3, 4),
        *[(f"only {n}", n, 1) for n in range(4)],
    ]
    assert batch_table.parts() == [3, 4]


def test_compaction_bounds_part_count_and_lookup_pushes_down_bucket_filter(
    spark, tmp_path, capsys
):
    BatchTable(spark, str(tmp_path), clustered_by="id").merge(
        spark.range(0, 2, 1, 1), 0
    )
    batch_table = BatchTable(spark, str(tmp_path), max_parts=5, clustered_by="id")
    for batch_id in range(1, 50):
        batch_table.merge(spark.range(2 * batch_id, 2 * batch_id + 2, 1, 1), batch_id)
        assert len(batch_table.parts()) <= 5 and len(list(tmp_path.iterdir())) <= 11
    assert (tmp_path / "release-000001").exists()
    assert sorted(row.id for row in batch_table.read().collect()) == list(range(100))
    matching_df = batch_table.read_matching(spark.range(98, 103))
    assert "PushedFilters: [In(_bucket" in get_physical_plan(matching_df, capsys)
    assert sorted(collect_tuples(matching_df)) == [(98,), (99,)]


def test_current_sales_upsert_handles_out_of_order_replayed_and_failed_batches(
    spark, tmp_path
):
    earlier_sale, keyless_sale, later_sale = sales(
        {"listing_key": "A", "extract_month": "202401"},
        {"listing_key": None},
        {"listing_key": "A", "extract_month": "202405", "close_price": None},
    )
    current_sales = CurrentSalesTable(spark, str(tmp_path))
    for batch in (
        [later_sale],
        [earlier_sale, keyless_sale],
        [earlier_sale, keyless_sale],
    ):
        current_sales.merge(table(spark, "sold_records", batch))
    with pytest.raises(Exception, match="made-up failure"):
        current_sales.merge(
            with_failing_column(
                table(spark, "sold_records", [{**earlier_sale, "row_id": 9}]),
                "close_price",
            )
        )
    columns = ["listing_key", "row_id", "close_price", "first_extract_month"]
    assert collect_tuples(current_sales.keyed.read(), *columns) == [
        ("A", 3, None, "202401")
    ]
    assert collect_tuples(current_sales.keyless.read(), "row_id") == [(2,)]


def test_sync_overwrites_only_changed_months_and_is_idempotent(spark, tmp_path):
    extract_dir = tmp_path / "extracts"
    extract_dir.mkdir()
    (extract_dir / "Sold202401.csv").write_text(
        "property_type,key\nResidential,kept\nLand,other\n"
    )
    for month in ("202402", "202403"):
        (extract_dir / f"Sold{month}_filled.csv").write_text(
            "property_type,key,a,b\nResidential,stand-in,1,2\n"
        )
    monthly_table = MonthlyTable(spark, str(tmp_path / "sales"))
    assert sync_sold_months(monthly_table, str(extract_dir)) == [
        "202401",
        "202402",
        "202403",
    ]

    (extract_dir / "Sold202402.csv").write_text(
        "added,key,property_type\nx,proper,Residential\n"
    )
    (extract_dir / "Sold202403.csv").write_text("property_type,key\n")
    assert sync_sold_months(monthly_table, str(extract_dir)) == ["202402", "202403"]
    assert sync_sold_months(monthly_table, str(extract_dir)) == []
    expected = [("202401", "kept", None), ("202402", "proper", "x")]
    assert (
        sorted(collect_tuples(monthly_table.read(), "extract_month", "key", "added"))
        == expected
    )
    assert len(list(Path(monthly_table.location).rglob("extract_month=202401"))) == 1


def test_modified_part_file_overwrites_month_partition(spark, tmp_path):
    part_path = tmp_path / "extracts/Sold202401.csv/part-1"
    part_path.parent.mkdir(parents=True)
    monthly_table = MonthlyTable(spark, str(tmp_path / "sales"))
    for key in ("first", "amended"):
        part_path.write_text(f"property_type,key\nResidential,{key}\n")
        assert sync_sold_months(monthly_table, str(tmp_path / "extracts")) == ["202401"]
        assert collect_tuples(monthly_table.read(), "key") == [(key,)]


def test_quarantine_stores_raw_values_and_rejection_reasons(spark, tmp_path):
    invalid_values = {
        "close_price": " 0.0 ",
        "bedrooms_total": "-1",
        "list_price": "TBD",
    }
    sales_df = table(spark, "sold_records", sales({}, invalid_values))
    rejected_df = quarantine_sales(sales_df, str(tmp_path)).read_csv(REJECTED_SALES)
    assert collect_tuples(rejected_df, *invalid_values, "broken_rules") == [
        (*invalid_values.values(), "close_price,bedrooms_total")
    ]
