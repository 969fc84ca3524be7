"""Exact set-similarity self-join over distinct sets, where each task holds at most two tiles of bounded size.

Candidates come from prefix filtering: two similar sets must share one of their rarest tokens. A token's *leader* is
the smallest ID of any set containing it, and each set is assigned to one *block* per leader of its prefix tokens.
Near-duplicates have the same leaders, so a set lands in few blocks regardless of its size. Blocks are partitioned
into tiles, and tile pairs are joined using signature trees. A pair of sets that shares several blocks is counted
only in the first.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from hearthline.llm.signature_tree import (
    build_signature_tree,
    find_similar_pairs,
    build_token_bitmaps,
)
from hearthline.llm.tables import materialize_parquet
from hearthline.scaling.checkpoints import checkpoint, snapshot
from hearthline.scaling.joins import join_dimension, disable_broadcast, salted_join

TILE_TOKENS = 1 << 18
# Fixed cost added to each set's token count. It bounds the number of sets per tile, and therefore the bitmap size.
_SET_OVERHEAD_TOKENS = 256
_LINKS_SCHEMA = "set_id long, neighbour long, links long"


def join_similar_sets(
    sets: DataFrame, threshold_percent: int, tile_tokens: int = TILE_TOKENS
) -> DataFrame:
    """Self-join the materialised, non-empty ``sets`` (``set_id``, ``size``, ``copies``, sorted ``shingles``).

    Returns rows of ``set_id``, ``neighbour`` and ``links``. These edges have the same connected components as the
    full similarity graph, but are far fewer in dense clusters. A set's ``links`` sum to the total ``copies`` of all
    sets similar to it.
    """
    assignments = checkpoint(_assign_blocks(sets, threshold_percent))
    assignments = checkpoint(
        _group_skewed_blocks(assignments, sets, threshold_percent, tile_tokens)
    )

    def join_tiles(members: pa.Table) -> pa.Table:
        return _join_tiles(members, threshold_percent)

    members = _assign_tile_pairs(assignments, tile_tokens).join(
        disable_broadcast(sets.select("set_id", "shingles")), "set_id"
    )
    verified_edges = members.groupBy("block", "low", "high").applyInArrow(
        join_tiles, _LINKS_SCHEMA
    )

    clique_members = assignments.filter(col("family") == col("block")).select(
        "set_id", "block", "copies"
    )
    clique_roots = clique_members.groupBy("block").agg(
        F.min("set_id").alias("neighbour"), F.sum("copies").alias("total")
    )
    clique_edges = join_dimension(clique_members, clique_roots, ["block"]).select(
        "set_id", "neighbour", col("total") - col("copies")
    )
    return verified_edges.union(clique_edges)


def _select_prefix_blocks(sets: DataFrame, threshold_percent: int) -> DataFrame:
    """Return ``set_id`` and ``block`` for each set's prefix: the tokens that could be its first match with a similar set.

    Prefix filtering works with any global token order and only needs the first few tokens of each set. Frequencies
    are therefore counted only for the low end of the hash range, and those tokens sort first, rarest first. The rest
    follow in hash order and each forms its own block; typically only very small sets have a prefix that reaches them.
    """
    max_counted_hash = (
        (min(2 * (100 - threshold_percent) + 10, 100) << 64) // 100 - (1 << 63) - 1
    )
    counted_shingles = F.filter("shingles", lambda shingle: shingle <= max_counted_hash)
    tokens = sets.select("set_id", explode(counted_shingles).alias("shingle"))
    shared_tokens = tokens.groupBy("shingle").agg(
        count("*").alias("frequency"), F.min("set_id").alias("leader")
    )
    shared_tokens = materialize_parquet(
        shared_tokens.filter("frequency > 1"), "shared-shingles"
    )
    token_runs = (
        salted_join(tokens, shared_tokens, ["shingle"])
        .groupBy("set_id", "frequency", "leader")
        .count()
    )

    # The first token shared by two similar sets precedes the rest of their overlap, which bounds the prefix length.
    prefix_length = expr(f"size - ({threshold_percent} * size + 99) div 100 + 1")
    sets_with_prefix = sets.withColumns(
        {"counted": size(counted_shingles), "leading": prefix_length}
    )
    token_runs = token_runs.join(
        disable_broadcast(sets_with_prefix.select("set_id", "counted", "leading")),
        "set_id",
    )
    suffix_count = F.sum("count").over(
        Window.partitionBy("set_id").orderBy(desc("frequency"), desc("leader"))
    )
    prefix_runs = token_runs.withColumn("before", col("counted") - suffix_count).filter(
        "before < leading"
    )
    uncounted_prefix = F.slice(
        "shingles", col("counted") + 1, (col("leading") - col("counted")).cast("int")
    )
    uncounted_blocks = sets_with_prefix.filter("leading > counted").select(
        "set_id", explode(uncounted_prefix)
    )
    return prefix_runs.select("set_id", col("leader").alias("block")).union(
        uncounted_blocks
    )


def _assign_blocks(sets: DataFrame, threshold_percent: int) -> DataFrame:
    """Return one row per set and assigned ``block``, with the set's ``earlier`` blocks and its first block, ``home``.

    A length filter drops a set from any block with no other set of similar size, which is common when a token is
    shared by chance.
    """
    size_class = floor(log("size") / math.log(100.1 / threshold_percent)).alias(
        "size_class"
    )
    set_metadata = sets.select("set_id", "size", "copies", size_class)
    candidates = checkpoint(
        _select_prefix_blocks(sets, threshold_percent)
        .distinct()
        .join(disable_broadcast(set_metadata), "set_id")
    )
    adjacent_classes = candidates.select(
        "block",
        explode(expr("sequence(size_class - 1, size_class + 1)")).alias("size_class"),
    )
    matchable_classes = (
        adjacent_classes.groupBy("block", "size_class")
        .count()
        .filter("count > 1")
        .drop("count")
    )
    assignments = join_dimension(
        candidates, matchable_classes, ["block", "size_class"], "left_semi"
    )

    assignments = assignments.groupBy("set_id", "size", "copies").agg(
        sort_array(collect_list("block")).alias("blocks")
    )
    return assignments.select("*", posexplode("blocks").alias("place", "block")).select(
        "set_id",
        "size",
        "copies",
        "block",
        col("blocks")[0].alias("home"),
        F.slice("blocks", 1, col("place")).alias("earlier"),
        (col("size") + _SET_OVERHEAD_TOKENS).alias("weight"),
    )


def _group_skewed_blocks(
    assignments: DataFrame, sets: DataFrame, threshold_percent: int, tile_tokens: int
) -> DataFrame:
    """Add a ``family`` column that groups sets in skewed blocks that need not be compared with each other.

    Sets with the same earlier ``home`` block are already handled in that block. Sets in their own home block form a
    clique, with the block ID as its ``family``, if each is so close to the block's consensus (majority) tokens that
    any two must be similar. This keeps the cost of a large near-duplicate cluster linear.
    """
    group_stats = assignments.groupBy("block", "home").agg(
        count("*").alias("crowd"), F.sum("weight").alias("crowd_weight")
    )
    assignments = join_dimension(
        assignments,
        group_stats.filter(col("crowd_weight") > tile_tokens).drop("crowd_weight"),
        ["block", "home"],
    )
    is_skewed = col("crowd").isNotNull()
    is_home_block = col("home") == col("block")
    remaining = assignments.filter(~(is_skewed & is_home_block)).withColumn(
        "family", when(is_skewed, col("home"))
    )
    skewed, skewed_count = snapshot(assignments.filter(is_skewed & is_home_block))
    if not skewed_count:
        return remaining

    skewed = skewed.join(disable_broadcast(sets.select("set_id", "shingles")), "set_id")
    tokens = skewed.select("block", "crowd", explode("shingles").alias("shingle"))
    majority_tokens = (
        tokens.groupBy("block", "crowd", "shingle")
        .count()
        .filter(2 * col("count") > col("crowd"))
    )
    # The collected list is bounded: there are fewer majority tokens than twice the mean set size.
    consensus = majority_tokens.groupBy("block").agg(
        collect_list("shingle").alias("consensus")
    )
    # Sets with a and b of the c consensus tokens share at least a + b - c, so each must cover half the required overlap.
    overlap_bound = 2 * array_size(array_intersect("shingles", "consensus")).cast(
        "long"
    ) - array_size("consensus")
    is_clique_member = (
        100 + threshold_percent
    ) * overlap_bound >= 2 * threshold_percent * col("size")
    classified = join_dimension(skewed, consensus, ["block"]).withColumn(
        "family", when(is_clique_member, col("block"))
    )
    return remaining.unionByName(classified.drop("shingles", "consensus"))


def _assign_tile_pairs(assignments: DataFrame, tile_tokens: int) -> DataFrame:
    """Hash-partition each ``family`` into tiles and replicate each set to its tile's pairs (``low``, ``high``)."""
    num_tiles = least(ceil(F.sum("weight") / tile_tokens), count("*"))
    family_stats = assignments.groupBy("block", "family").agg(
        num_tiles.alias("tiles"), count("*").alias("members")
    )
    block_window = Window.partitionBy("block")
    family_stats = family_stats.withColumns(
        {
            "first": F.sum("tiles").over(block_window.orderBy("family")) - col("tiles"),
            "all_tiles": F.sum("tiles").over(block_window),
            "members": F.sum("members").over(block_window),
        }
    )
    with_tile_ranges = join_dimension(
        assignments, family_stats.filter("members > 1"), ["block", "family"], "inner"
    )

    num_skipped_tiles = when(col("family").isNull(), 0).otherwise(col("tiles"))
    num_partner_tiles = col("all_tiles") - num_skipped_tiles
    replicated = with_tile_ranges.filter(num_partner_tiles > 0).withColumn(
        "nth", explode(sequence(lit(0), num_partner_tiles - 1))
    )
    tile = col("first") + pmod(xxhash64("set_id"), col("tiles"))
    partner_tile = col("nth") + when(
        col("nth") >= col("first"), num_skipped_tiles
    ).otherwise(0)
    pair_columns = [
        least(tile, partner_tile).alias("low"),
        greatest(tile, partner_tile).alias("high"),
    ]
    return replicated.select(
        "set_id",
        "copies",
        "earlier",
        "block",
        *pair_columns,
        (tile > partner_tile).alias("is_high"),
    )


def _join_tiles(members: pa.Table, threshold_percent: int) -> pa.Table:
    """Join two tiles, or self-join one, and reduce the matches to a spanning forest and a link count per set."""

    def flatten_list_column(name: str) -> tuple[np.ndarray, np.ndarray]:
        lists = members[name].combine_chunks()
        return (
            lists.flatten().to_numpy(),
            lists.offsets.to_numpy() - lists.offsets[0].as_py(),
        )

    tokens, offsets = flatten_list_column("shingles")
    bitmaps = build_token_bitmaps(tokens, offsets)
    sizes = np.diff(offsets)
    earlier_blocks = build_token_bitmaps(*flatten_list_column("earlier"))
    set_ids, copies, is_high = (
        members[name].to_numpy() for name in ("set_id", "copies", "is_high")
    )
    # Similar sets usually have the same minimum hash, so sorting by it keeps each node's bitmap sparse.
    order = np.lexsort((sizes, tokens[offsets[:-1]]))
    low_rows = order[~is_high[order]]
    high_rows = order[is_high[order]]
    left_tree = build_signature_tree(bitmaps[low_rows], sizes[low_rows])
    if members["low"][0] == members["high"][0]:
        high_rows, right_tree = low_rows, left_tree
    else:
        right_tree = build_signature_tree(bitmaps[high_rows], sizes[high_rows])

    link_counts = np.zeros(len(sizes), np.int64)
    roots = np.arange(len(sizes))
    for left_rows, right_rows in find_similar_pairs(
        left_tree, right_tree, threshold_percent
    ):
        left_rows = low_rows[left_rows]
        right_rows = high_rows[right_rows]
        is_new_pair = ~(earlier_blocks[left_rows] & earlier_blocks[right_rows]).any(
            axis=1
        )
        left_rows = left_rows[is_new_pair]
        right_rows = right_rows[is_new_pair]
        np.add.at(link_counts, left_rows, copies[right_rows])
        np.add.at(link_counts, right_rows, copies[left_rows])
        roots = _union_components(roots, left_rows, right_rows)
    return pa.table(
        {"set_id": set_ids, "neighbour": set_ids[roots], "links": link_counts}
    ).filter(link_counts > 0)


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return each node's component root after adding the given edges, using hooking and pointer jumping."""
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
