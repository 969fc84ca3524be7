"""Record linkage: identify the sold records that refer to the same home."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    posexplode,
    replace,
    when,
)

from hearthline.functions.text import normalize_text, null_if_empty, trim_text
from hearthline.scaling.checkpoints import checkpoint
from hearthline.scaling.components import connected_components
from hearthline.scaling.joins import join_dimension, disable_broadcast


def parcel_key() -> Column:
    """Return the trimmed parcel number without hyphens, or null if the result is empty."""
    return null_if_empty(replace(trim_text("parcel_number"), lit("-")))


def address_key() -> Column:
    """Build a match key from the five-character postal code and normalized street address; null if either is missing."""
    street = normalize_text("unparsed_address")
    postal_code = trim_text("postal_code").substr(1, 5)
    # The length prefix prevents key collisions when a short postal code is followed by a street number.
    return when(
        (street != "") & (postal_code != ""),
        concat(length(postal_code), postal_code, street),
    )


def link_homes(sold_records: DataFrame) -> DataFrame:
    """Assign each ``row_id`` the ``home_id`` and row count (``home_rows``) of its cluster of linked records.

    Records are linked transitively by a shared listing key, parcel or address. Each record gets an edge
    only to the first record with the same identifier, so n duplicates produce n edges rather than n squared.
    """
    identifiers = array(
        null_if_empty(trim_text("listing_key")), parcel_key(), address_key()
    )
    join_key = ["kind", "identifier"]
    record_identifiers = checkpoint(
        sold_records.select("row_id", posexplode(identifiers).alias(*join_key)).dropna()
    )
    identifier_stats = record_identifiers.groupBy(*join_key).agg(
        F.min("row_id").alias("neighbour"), count("*").alias("mentions")
    )
    edges = join_dimension(
        record_identifiers,
        identifier_stats.filter(col("mentions") > 1),
        join_key,
        "inner",
    )
    components = connected_components(
        edges.select(col("row_id").alias("node"), "neighbour")
    )

    homes = components.groupBy("component").agg(
        F.min("node").alias("home_id"), count("*").alias("home_rows")
    )
    linked_records = join_dimension(components, homes, ["component"]).withColumnRenamed(
        "node", "row_id"
    )
    return (
        sold_records.select("row_id")
        .join(disable_broadcast(linked_records), "row_id", "left")
        .select(
            "row_id",
            coalesce("home_id", "row_id").alias("home_id"),
            coalesce("home_rows", lit(1)).alias("home_rows"),
        )
    )
