"""Helpers for building small inputs and comparing results."""

import math
import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hearthline.sources.literals import create_local_dataframe
from hearthline.sources.tables import TABLE_COLUMNS, table_path, table_schema

DEFAULT_SALE = {
    "extract_month": "202403",
    "property_type": "Residential",
    "county_or_parish": "Alder",
    "listing_contract_date": "2024-01-10",
    "purchase_contract_date": "2024-02-09",
    "close_date": "2024-03-10",
    "contract_status_change_date": "2024-03-10",
    "close_price": "500000",
    "list_price": "500000",
    "original_list_price": "400000",
    "living_area": "2000",
    "bedrooms_total": "3",
    "bathrooms_total_integer": "2",
    "days_on_market": "30",
    "latitude": "35.5",
    "longitude": "-119.5",
}


def sales(*overrides):
    """Build one sold record per dict in ``overrides``, applied on top of ``DEFAULT_SALE``. Row IDs start at 1."""
    return [
        {"row_id": row_id, "listing_key": f"K{row_id}", **DEFAULT_SALE, **override}
        for row_id, override in enumerate(overrides, start=1)
    ]


def table(spark, name, rows):
    """Create a DataFrame from dicts using the schema of table ``name``."""
    return create_local_dataframe(
        spark,
        [[row.get(field) for field in TABLE_COLUMNS[name]] for row in rows],
        table_schema(name),
    )


def write_rows(path, name, rows):
    """Write dicts to a single Parquet file using the schema of table ``name``."""
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(table_schema(name))), path
    )


def write_tables(data_dir, tables):
    """Write every table to ``data_dir``. Tables missing from ``tables`` are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in TABLE_COLUMNS:
        write_rows(table_path(str(data_dir), name), name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir, name):
    """Read table ``name`` as a list of dicts."""
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def run_sql(data_dir, sql):
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_COLUMNS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def collect_tuples(df, *columns):
    """Collect the rows of ``df`` as tuples, selecting only ``columns`` if given."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_same_rows(actual, expected):
    """Assert that both inputs contain the same rows, ignoring order and allowing for floating-point error."""

    def sort_key(row):
        exact_values = [
            repr(value)
            for value in row
            if value is not None and not isinstance(value, float)
        ]
        return exact_values, [
            float(f"{value:.7g}") if isinstance(value, float) else value is None
            for value in row
        ]

    def values_match(left, right):
        both_doubles = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
            if both_doubles
            else left == right
        )

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, data_dir, sql):
    """Assert that ``df`` has the same columns and rows as the DuckDB result of ``sql``."""
    expected_columns, expected_rows = run_sql(data_dir, sql)
    assert df.columns == expected_columns
    assert_same_rows(collect_tuples(df), expected_rows)


def get_physical_plan(df, capsys):
    """Return the physical plan printed by ``df.explain()``."""
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def count_jobs(spark, action):
    """Run ``action`` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


@contextmanager
def configured(spark, overrides):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
