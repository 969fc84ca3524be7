"""Raw input tables: ``<name>.parquet`` files or directories whose data columns are still unparsed strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from hearthline.schema import CONTACT_COLUMNS, DATE_COLUMNS, NUMBER_COLUMNS

_RECORD_ID_COLUMNS = (
    "row_id",
    "extract_month",
    "listing_key",
    "property_type",
    "county_or_parish",
)

TABLE_COLUMNS = {
    "sold_records": (
        *_RECORD_ID_COLUMNS,
        *DATE_COLUMNS,
        *NUMBER_COLUMNS,
        *CONTACT_COLUMNS,
        "property_sub_type",
        "city",
        "postal_code",
        "parcel_number",
        "list_office_name",
        "garage_spaces",
        "pool_private_yn",
        "public_remarks",
        "builder_name",
        "tax_annual_amount",
        "waterfront_yn",
        "fireplaces_total",
    ),
    "listing_records": (
        *_RECORD_ID_COLUMNS,
        "listing_contract_date",
        "contract_status_change_date",
        "standard_status",
        "list_price",
        "original_list_price",
        "living_area",
        "bedrooms_total",
        "latitude",
        "longitude",
        "property_sub_type",
        "city",
        "list_office_name",
    ),
    "extract_files": ("file_id", "file_name", "header_line"),
    "extract_lines": ("line_id", "file_id", "line_text"),
    "weekly_rates": ("observation_date", "rate_percent"),
    "district_features": (
        "feature_id",
        "district_type",
        "district_name",
        "geometry_json",
    ),
    "district_files": ("file_name", "geojson_text"),
}


def table_schema(name: str) -> StructType:
    """Return the declared schema of a table: ``*_id`` columns are bigint and all others are strings."""
    return StructType(
        [
            StructField(field, LongType() if field.endswith("_id") else StringType())
            for field in TABLE_COLUMNS[name]
        ]
    )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, as_stored: bool = False
) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job.

    Set ``as_stored`` to infer the schema instead, for jobs that validate columns or pass unknown ones through.
    """
    return (spark.read if as_stored else spark.read.schema(table_schema(name))).parquet(
        table_path(data_dir, name)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, *, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream of its existing rows, followed by those of each file added to its directory."""
    reader = spark.readStream.schema(table_schema(name))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a plain path to a single file, but accepts a glob that matches it.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
