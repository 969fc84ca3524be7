"""Near-duplicate detection using the exact Jaccard similarity of word shingles.

Singletons (documents that provably match no other) are filtered out first, and identical shingle sets are
deduplicated. Signature trees then find all similar pairs of distinct sets, which are grouped into connected components.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    length,
    lit,
    max_by,
    struct,
    to_json,
    xxhash64,
)

from hearthline.functions.columns import column
from hearthline.llm.set_join import TILE_TOKENS, join_similar_sets
from hearthline.llm.shingles import flag_singletons, build_shingle_sets
from hearthline.llm.tables import doc_id, materialize_parquet
from hearthline.llm.texts import sanitize_text
from hearthline.scaling.checkpoints import checkpoint
from hearthline.scaling.components import connected_components
from hearthline.scaling.joins import (
    Dimension,
    join_dimension,
    disable_broadcast,
    salted_join,
)
from hearthline.storage.scratch import scratch_table

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80


def find_jaccard_components(
    documents: DataFrame,
    n: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    tile_tokens: int = TILE_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    A document's shingle set contains the 64-bit hashes of the distinct word ``n``-grams in its full text, split on
    ASCII whitespace with A to Z lower-cased. Two documents are linked if their Jaccard similarity is at least
    ``min_percent`` (inclusive). ``n_links`` is the number of directly linked documents, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. ``tile_tokens`` limits the work per task without affecting results.

    Null or empty texts are never linked. Rows with the same ``doc_id`` count as one document, using the largest of
    their shingle sets. Rows with a null ``doc_id`` are dropped. Empty input gives an empty result.
    """
    if n < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "Shingles need at least one word, and min_percent must be from 1 to 100."
        )
    rows = documents.select(doc_id(), sanitize_text()).dropna(subset="doc_id")
    flagged = materialize_parquet(
        flag_singletons(rows, n, min_percent), "shingle-counts"
    )
    candidates = join_dimension(
        rows, flagged.filter(~col("is_loner")).select("doc_id"), ["doc_id"], "left_semi"
    )
    with scratch_table(build_shingle_sets(candidates, n)) as shingled:
        doc_digests = shingled.groupBy("doc_id").agg(
            F.max(struct("size", "digest")).alias("set")
        )
        doc_digests = checkpoint(doc_digests.select("doc_id", "set.*"))
        digest_groups = doc_digests.groupBy("digest", "size").agg(
            F.min("doc_id").alias("set_id"), count("*").alias("copies")
        )
        # Map-side aggregation removes duplicates, so each task shuffles a given set at most once.
        shingles_by_digest = shingled.groupBy("digest").agg(
            first("shingles").alias("shingles")
        )
        with scratch_table(
            digest_groups.join(disable_broadcast(shingles_by_digest), "digest")
        ) as sets:
            edges = checkpoint(join_similar_sets(sets, min_percent, tile_tokens))
            clustered = salted_join(
                doc_digests,
                checkpoint(_compute_set_components(sets, edges)),
                ["digest"],
            )
    singletons = flagged.filter("is_loner").select("doc_id", "size", "doc_id", lit(0))
    return clustered.select(
        "doc_id", col("size").alias("n_shingles"), "component_id", "n_links"
    ).union(singletons)


def remove_near_duplicates(
    documents: DataFrame,
    n: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component from :func:`find_jaccard_components`.

    All columns are preserved. If several rows share that ``doc_id``, one with the longest text is kept. Rows with a
    null ``doc_id`` are always kept.
    """
    components = find_jaccard_components(documents, n, min_percent)
    near_duplicates = components.filter("doc_id != component_id").select(
        "doc_id", lit(True).alias("is_surplus")
    )
    duplicate_ids = (
        documents.groupBy(doc_id())
        .count()
        .filter("count > 1")
        .dropna()
        .select("doc_id", lit(False))
    )
    flagged_ids = checkpoint(
        near_duplicates.union(duplicate_ids)
        .groupBy("doc_id")
        .agg(F.max("is_surplus").alias("is_surplus"))
    )

    rows = documents.select(
        doc_id(), struct(*map(column, documents.columns)).alias("row")
    )
    deduplicated = join_dimension(
        rows, flagged_ids.select("doc_id"), ["doc_id"], "left_anti"
    )
    ids_to_deduplicate = Dimension.measure(
        flagged_ids.filter(~col("is_surplus")).select("doc_id"), ["doc_id"]
    )
    if not ids_to_deduplicate.is_empty:
        longest_row = max_by(
            "row", struct(length("row.text"), xxhash64(to_json("row")))
        )
        deduplicated = deduplicated.union(
            ids_to_deduplicate.attach(rows, "left_semi")
            .groupBy("doc_id")
            .agg(longest_row)
        )
    return deduplicated.select("row.*")


def _compute_set_components(sets: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the ``component_id`` and ``n_links`` shared by the documents with each ``digest``."""
    labels = connected_components(
        edges.select(col("set_id").alias("node"), "neighbour")
    )
    component_ids = labels.groupBy("component").agg(F.min("node").alias("component_id"))
    components = join_dimension(labels, component_ids, ["component"]).select(
        col("node").alias("set_id"), "component_id"
    )
    link_counts = edges.groupBy("set_id").agg(F.sum("links").alias("links"))
    joined = sets.join(disable_broadcast(components), "set_id", "left").join(
        disable_broadcast(link_counts), "set_id", "left"
    )
    return joined.select(
        "digest",
        coalesce("component_id", "set_id").alias("component_id"),
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
    )
