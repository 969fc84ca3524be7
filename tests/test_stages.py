"""Test the six stages, the end-to-end pipeline and the CLI on a few synthetic files."""

import csv
from pathlib import Path

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector

from hearthline.cli import main
from hearthline.errors import MissingInputError
from hearthline.operators.cleaning import cleaned_sales
from hearthline.operators.rates import monthly_rates
from hearthline.plans.chain import CSV_OUTPUTS, PipelineInputs, run_pipeline
from hearthline.plans.profile import run_profile
from hearthline.sources.tables import TABLE_COLUMNS
from tests.awkward_tables import (
    feature_collection,
    csv_line,
    to_mercator,
    polygon,
    square,
)
from tests.support import sales, table

SOLD_RECORDS_HEADER = TABLE_COLUMNS["sold_records"][2:]
JANUARY_SALES = sales(
    {"close_price": "$1,200"},
    {},
    {"property_type": " residential"},
    {"living_area": "0"},
    {"latitude": "0"},
)
FEBRUARY_SALES = [
    {**sale, "listing_key": f"F{sale['row_id']}"}
    for sale in sales({}, {"close_price": "9000000"}, {})
]
# Column names that Spark could misinterpret or that could collide with a stage's temporary columns.
UNKNOWN_COLUMNS = [
    "extra.note",
    "matches",
    "value",
    "index",
    "fields",
    "count",
    "rows",
    "file_name",
]
SALES_BOUNDING_BOX = square(-120, 35, 1)


def write_extract(path, header, records):
    lines = [header, *([record.get(name) for name in header] for record in records)]
    path.write_text("".join(csv_line(line) + "\n" for line in lines))


def read_exported_csv(output_dir, name):
    """Return the rows of the CSV output ``name``, parsed independently of hearthline."""
    [csv_dir] = Path(output_dir).rglob(f"{name}.csv")
    return [
        row
        for part in sorted(csv_dir.glob("*.csv"))
        for row in csv.DictReader(part.read_text().splitlines())
    ]


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inputs")
    write_extract(input_dir / "Sold202401.csv", SOLD_RECORDS_HEADER, JANUARY_SALES)
    write_extract(
        input_dir / "Sold202402_filled.csv",
        [*UNKNOWN_COLUMNS, *reversed(SOLD_RECORDS_HEADER), "a", "b"],
        FEBRUARY_SALES,
    )
    write_extract(input_dir / "Sold202403.csv", SOLD_RECORDS_HEADER, [])
    write_extract(
        input_dir / "Listing202401.csv",
        ["property_type", "listing_contract_date"],
        JANUARY_SALES,
    )
    (input_dir / "rates.csv").write_text(
        "observation_date,MORTGAGE\n2024-01-04,6.5\n2024-03-07,7\n2024-03-14,.\n"
    )
    layer = feature_collection(
        [("Unified", "Alder Unified", polygon(to_mercator(SALES_BOUNDING_BOX)))],
        "EPSG:3857",
    )
    (input_dir / "layer.geojson").write_text(layer)
    return PipelineInputs(
        str(input_dir), str(input_dir / "rates.csv"), str(input_dir / "layer.geojson")
    )


@pytest.fixture(scope="module")
def finished(spark, inputs, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("finished"))
    input_args = [
        "--extracts",
        inputs.extract_dir,
        "--rates",
        inputs.series_path,
        "--districts",
        inputs.layer_path,
    ]
    assert (
        main(["chain", *input_args, "--data", output_dir, "--last-month", "202404"])
        == 0
    )
    return output_dir


def test_pipeline_writes_all_27_outputs_with_headers(finished):
    outputs = [path for path in Path(finished).rglob("*.csv") if path.is_dir()]
    assert len(outputs) == 27
    assert set(outputs) == {
        Path(finished, subdir, f"{name}.csv")
        for subdir in CSV_OUTPUTS
        for name in CSV_OUTPUTS[subdir]
    }
    assert all(
        min(output.glob("part-*")).read_text()[0].isalpha() for output in outputs
    )


def test_row_counts_order_listings_first_and_include_header_only_month(finished):
    assert [
        list(row.values()) for row in read_exported_csv(finished, "row_counts")
    ] == [
        ["listing", "202401", "5", "5", "4"],
        ["sold", "202401", "5", "8", "7"],
        ["sold", "202402", "3", "8", "7"],
        ["sold", "202403", "0", "8", "7"],
    ]


def test_profiling_accepts_values_that_cleaning_rejects(finished):
    profiled_prices = {
        row["listing_key"]: row["close_price"]
        for row in read_exported_csv(finished, "profiled_sales")
    }
    cleaned_prices = {
        row["listing_key"]: row["close_price"]
        for row in read_exported_csv(finished, "cleaned_sales")
    }
    assert (profiled_prices["K1"], cleaned_prices["K1"]) == ("1200.0", "")
    assert set(profiled_prices) - set(cleaned_prices) == {"K3", "K4"}
    assert [
        row["property_type"] for row in read_exported_csv(finished, "property_types")
    ] == ["Residential", "residential"]
    assert read_exported_csv(finished, "filter_summary")[0][
        "columns_before_filter"
    ] == str(len(SOLD_RECORDS_HEADER) + len(UNKNOWN_COLUMNS))


def test_analysis_dataset_keeps_all_except_contact_columns(finished):
    rows_by_key = {
        row["listing_key"]: row for row in read_exported_csv(finished, "analysis_sales")
    }
    assert set(rows_by_key) == {"K1", "K2", "K5", "F1", "F3"}
    expected = {
        "rate_30yr_fixed": "7.0",
        "district_name": "Alder Unified",
        "any_iqr_outlier_flag": "false",
    }
    assert set(UNKNOWN_COLUMNS) <= set(rows_by_key["K2"])
    assert expected.items() <= rows_by_key["K2"].items()
    assert not {
        "list_agent_email",
        "unparsed_address",
        "load_order",
        "a",
        "name_count",
    } & set(rows_by_key["K2"])
    assert len(read_exported_csv(finished, "flagged_sales")) == 6


def test_sample_preserves_input_file_order(finished):
    assert [
        row["listing_key"] for row in read_exported_csv(finished, "complete_sample")
    ] == ["K2", "F1", "F2", "F3"]
    assert [
        row["row_count"] for row in read_exported_csv(finished, "district_mapping")
    ] == ["6", "5", "1", "5", "0", "1", "1"]


def test_resume_detects_new_input_at_same_path(spark, inputs, tmp_path):
    run_pipeline(spark, inputs, str(tmp_path), ["ingest", "rates"])
    (tmp_path / "ingest").rename(tmp_path / "archived")
    statuses = run_pipeline(
        spark, inputs, str(tmp_path), ["ingest", "rates"], resume=True
    )
    assert statuses == {"ingest": "done", "rates": "done"}


def test_listing_with_missing_rate_does_not_fail_pipeline(spark, inputs, tmp_path):
    (tmp_path / "rates.csv").write_text("date,rate\n2024-03-07,7\n")
    march_rate_inputs = PipelineInputs(
        inputs.extract_dir, str(tmp_path / "rates.csv"), inputs.layer_path
    )
    assert run_pipeline(
        spark, march_rate_inputs, str(tmp_path), ["ingest", "rates"]
    ) == {"ingest": "done", "rates": "done"}
    assert sorted(path.name for path in (tmp_path / "rates").glob("*/")) == [
        "monthly",
        "sold",
    ]
    assert (
        run_pipeline(
            spark, march_rate_inputs, str(tmp_path), ["ingest", "rates"], resume=True
        )["rates"]
        == "reused"
    )


def test_spark_ml_still_works_after_pipeline_run(spark, finished):
    training_df = spark.range(20).selectExpr(
        "id % 2 AS label", "array(double(id % 2)) AS values"
    )
    training_df = training_df.withColumn("features", array_to_vector("values"))
    assert (
        LogisticRegression(maxIter=2)
        .fit(training_df)
        .transform(training_df)
        .filter("prediction = label")
        .count()
        == 20
    )


@pytest.mark.parametrize(
    "stage",
    [
        lambda spark, data_dir: run_profile(spark, data_dir, data_dir),
    ],
)
def test_stage_reports_missing_input_path(spark, tmp_path, stage):
    with pytest.raises(MissingInputError, match=str(tmp_path)):
        stage(spark, str(tmp_path))


def test_cli_logs_error_without_traceback(spark, tmp_path, caplog):
    assert main(["clean", "--data", str(tmp_path)]) == 1
    assert (
        "Nothing has been published" in caplog.text and "Traceback" not in caplog.text
    )


def test_cli_publishes_query_result(spark, awkward_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "iqr_thresholds",
                "--tables",
                awkward_dir,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert len(read_exported_csv(tmp_path, "iqr_thresholds")) == 3
