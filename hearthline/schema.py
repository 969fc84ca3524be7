"""Names of the two datasets and of the columns the jobs use. All other columns pass through unchanged."""

from pyspark.sql import DataFrame

LISTING, SOLD = "listing", "sold"
DATASETS = (LISTING, SOLD)

COUNTY = "county_or_parish"
DATE_COLUMNS = (
    "close_date",
    "purchase_contract_date",
    "listing_contract_date",
    "contract_status_change_date",
)
NUMBER_COLUMNS = (
    "close_price",
    "list_price",
    "original_list_price",
    "living_area",
    "lot_size_acres",
    "bedrooms_total",
    "bathrooms_total_integer",
    "days_on_market",
    "year_built",
    "latitude",
    "longitude",
)
# PII, excluded from all outputs published for analysis.
CONTACT_COLUMNS = ("list_agent_email", "unparsed_address")

RATE_MONTH = "year_month"
RATE = "rate_30yr_fixed"

# Lineage columns are added during ingestion, so they are not profiled or counted as data.
LOAD_ORDER = "load_order"
LINEAGE_COLUMNS = ("row_id", "extract_month", "from_fallback", LOAD_ORDER)


def data_columns(df: DataFrame) -> list[str]:
    """Return the non-lineage columns of ``df`` in schema order."""
    return [name for name in df.columns if name not in LINEAGE_COLUMNS]


def load_order_column(df: DataFrame) -> str:
    """Return the column that sorts records in ingestion order: the file position, or a loaded table's row id."""
    return LOAD_ORDER if LOAD_ORDER in df.columns else "row_id"
