"""Exact deduplication with skew-safe salted aggregation, using only built-in DataFrame functions.

Digests are only used to route rows. A digest that occurs once proves its text is unique; all other texts are compared
in full at each of the three stages, so a hash collision can never merge two different texts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    sha2,
    spark_partition_id,
    unhex,
)

from hearthline.llm.tables import doc_id, materialize_parquet
from hearthline.scaling.joins import Dimension, disable_broadcast


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of UTF-8 encoded ``text``."""
    return unhex(sha2(text, 256))


def find_exact_duplicates(
    documents: DataFrame,
    salts: int | None = None,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text's ``digest`` for each input row.

    Among identical texts of any length, the row with the largest ``doc_id`` is kept. Null and empty texts are treated
    as equal. Duplicate rows all count towards ``group_size`` and get the same result. Rows with a null ``doc_id`` also
    count but are never ``kept``. Empty input gives an empty result. Each duplicate group is spread over up to
    ``salts`` tasks, which defaults to the number of shuffle partitions.
    """
    salts = salts or int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    text = coalesce("text", lit(""))
    hashed = documents.select(
        doc_id(), digest(text).alias("digest"), text.alias("text")
    )

    digests = materialize_parquet(hashed.drop("text"), "digests")
    duplicate_digests = Dimension.measure(
        digests.groupBy("digest").count().filter("count > 1").select("digest"),
        ["digest"],
    )
    unique = duplicate_digests.attach(digests, "left_anti").withColumns(
        {"keep_id": doc_id(), "group_size": lit(1)}
    )

    # Materialize the salt with each row so that both reads below, and any retried task, see the same value.
    candidates = duplicate_digests.attach(hashed, "left_semi").withColumn(
        "salt", spark_partition_id() % salts
    )
    candidates = materialize_parquet(candidates, "suspected-copies")
    duplicates = candidates.join(
        disable_broadcast(_select_survivors_by_salt(candidates)),
        ["digest", "salt", "text"],
    )

    return unique.unionByName(duplicates.drop("salt", "text")).select(
        "doc_id",
        "keep_id",
        col("group_size").cast("long"),
        coalesce(col("doc_id") == col("keep_id"), lit(False)).alias("kept"),
        "digest",
    )


def _select_survivors_by_salt(candidates: DataFrame) -> DataFrame:
    """Return each text's ``keep_id`` and ``group_size``, replicated for every salt the text occurs with.

    Rows in the same partition share a salt, so the map side of the first aggregation deduplicates within each task.
    Its reduce side merges tasks with the same salt, so the second aggregation sees at most one row per text and salt.
    """
    salted_survivors = candidates.groupBy("digest", "salt", "text").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    survivors = salted_survivors.groupBy("digest", "text").agg(
        F.max("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
        collect_list("salt").alias("salt"),
    )
    return survivors.withColumn("salt", explode("salt"))
