"""Test the skew-resistant operators against brute-force results under both execution plans."""

import random
from collections import Counter, defaultdict
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    least,
    lit,
    repeat,
    spark_partition_id,
    struct,
)

from hearthline import settings as limits
from hearthline.scaling import quantiles
from hearthline.scaling.checkpoints import snapshot
from hearthline.scaling.components import connected_components
from hearthline.scaling.joins import Dimension, join_dimension, salted_join
from hearthline.scaling.ordering import (
    latest_per_key,
    with_row_number,
    split_hot_keys,
    with_lag_lead,
)
from hearthline.scaling.periods import (
    PERIOD_KEY,
    explode_containing_periods,
    explode_covering_periods,
)
from hearthline.scaling.quantiles import exact_medians, exact_quantiles
from hearthline.scaling.repeated_medians import MeasuredGroups
from hearthline.sources.literals import create_local_dataframe
from tests.support import (
    assert_same_rows,
    configured,
    get_physical_plan,
    collect_tuples,
)

QUANTILE_PROBABILITIES = [0, 0.01, 0.25, 0.5, 0.9, 1]


def test_exact_quantiles_match_numpy(spark, either_plan):
    rng = np.random.default_rng(1)
    groups = {
        "spread": rng.lognormal(12, 3, 3000) * rng.choice([-1, 1], 3000),
        "narrow": np.append(1 + rng.random(3000) * 1e-9, [1.001, 1e300, 5e-324]),
        "tied": rng.choice([-0.0, 0.0, 7.0, 7.000001], 500),
        None: np.array([1.0, 2.0, 3.0, 10.0]),
        "single": np.array([5.0]),
    }
    rows = [
        (group, float(value)) for group, values in groups.items() for value in values
    ]
    df = create_local_dataframe(
        spark, [*rows, (None, None), ("void", None)], "group string, value double"
    )
    actual = exact_quantiles(
        df,
        ["value"],
        QUANTILE_PROBABILITIES,
        ["group"],
        aggregates=[count("*").alias("rows")],
    ).collect()
    by_group = {row.group: row for row in actual}
    for group, values in groups.items():
        assert by_group[group].value == pytest.approx(
            np.quantile(values, QUANTILE_PROBABILITIES), rel=1e-14, abs=0
        )
    assert (by_group["void"].value, by_group["void"].rows, by_group[None].rows) == (
        None,
        1,
        5,
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.floats(-1e150, 1e150) | st.integers(-3, 3).map(float) | st.none(),
        min_size=20,
        max_size=200,
    )
)
def test_both_quantile_plans_return_identical_values(spark, values):
    df = create_local_dataframe(spark, [[value] for value in values], "value double")
    sort_based_result = exact_quantiles(df, ["value"], QUANTILE_PROBABILITIES).first()
    with configured(spark, {limits.MAX_GROUP_ROWS: "2"}):
        assert (
            exact_quantiles(
                df.repartition(3), ["value"], QUANTILE_PROBABILITIES
            ).first()
            == sort_based_result
        )


def test_hot_groups_bypass_sort_based_plan(spark, tiny_limits, monkeypatch):
    def spy_by_sorting(df, *args, original=quantiles._by_sorting):
        sorted_groups.update(collect_tuples(df, "group"))
        return original(df, *args)

    sorted_groups = set()
    monkeypatch.setattr(quantiles, "_by_sorting", spy_by_sorting)
    medians = exact_medians(
        spark.range(1003).withColumn("group", expr("IF(id < 1000, id % 2, 2)")),
        ["id"],
        ["group"],
    )
    assert sorted_groups == {(2,)}
    assert sorted(collect_tuples(medians)) == [(0, 499.0), (1, 500.0), (2, 1001.0)]


@pytest.mark.parametrize("limit", [1, 25, 400, 10_000])
def test_repeated_medians_are_exact_for_any_group_size_limit(spark, limit):
    rng = np.random.default_rng(limit)
    groups = {
        "even": rng.normal(size=3000),
        "tied": rng.choice([1.0, 2.0], 1001),
        None: np.array([1.0, 4.0]),
    }
    groups["halves"] = np.repeat([1.0, 2.0], 500)
    rows = [
        (group, float(value)) for group, values in groups.items() for value in values
    ]
    df = create_local_dataframe(spark, rows, "group string, value double")
    with configured(spark, {limits.MAX_GROUP_ROWS: str(limit)}):
        medians = dict(
            collect_tuples(MeasuredGroups.of(df, "group").medians(df, "value").frame)
        )
    assert medians == pytest.approx(
        {group: np.median(values) for group, values in groups.items()}, rel=1e-12
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_preserves_join_results(spark, tiny_limits, how):
    left = (
        [("hot", 0)] * 40
        + [("hot", n) for n in range(60)]
        + [(None, n) for n in range(30)]
        + [("alone", 1)] * 25
    )
    right = [("hot", n) for n in range(12)] + [(None, 3), ("unused", 0)]
    joined = salted_join(
        create_local_dataframe(spark, left, "key string, a long"),
        create_local_dataframe(spark, right, "key string, b long"),
        ["key"],
        how,
        col("a") < col("b") * 4,
    )
    row_matches = [
        (row, [b for key, b in right if key == row[0] and row[1] < b * 4])
        for row in left
    ]
    expected = {
        "inner": [(*row, b) for row, matches in row_matches for b in matches],
        "left": [(*row, b) for row, matches in row_matches for b in matches or [None]],
        "left_semi": [row for row, matches in row_matches if matches],
        "left_anti": [row for row, matches in row_matches if not matches],
    }
    assert Counter(collect_tuples(joined)) == Counter(expected[how])


def test_hot_key_is_distributed_across_partitions(spark, tiny_limits):
    facts = spark.range(4000).withColumn("key", least("id", lit(1)))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined = join_dimension(
            facts, spark.range(2).toDF("key").withColumn("label", -col("key")), ["key"]
        )
        partition_counts = (
            joined.select(spark_partition_id().alias("task"), "label")
            .groupBy("task")
            .agg(count("label"))
        )
        assert max(row_count for _, row_count in partition_counts.collect()) < 4000 / 4


def test_salted_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        salted_join(
            spark.range(1), spark.range(1).select(col("id").cast("int")), ["id"]
        )


def test_salting_is_deterministic_across_task_retries(spark, tiny_limits):
    facts = spark.range(2000, numPartitions=4).withColumn("key", least("id", lit(1)))

    def get_partition_assignments(df):
        joined = salted_join(df, spark.range(2).toDF("key"), ["key"])
        return dict(collect_tuples(joined, "id", spark_partition_id()))

    # A retried task may receive its rows in a different order.
    reordered = snapshot(facts.sortWithinPartitions(desc("id"))).frame
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert get_partition_assignments(reordered) == get_partition_assignments(facts)


def test_dimension_is_broadcast_only_within_size_threshold(spark, capsys):
    wide_df = spark.range(10).withColumn(
        "notes", array(struct(repeat(col("id").cast("string"), 1000)))
    )
    dimension = Dimension.measure(wide_df, ["id"])
    assert 10_000 < dimension.size_bytes < 12_000
    assert "BroadcastHashJoin" in get_physical_plan(
        dimension.attach(spark.range(5)), capsys
    )
    with configured(spark, {limits.MAX_BROADCAST_BYTES: "10000"}):
        assert "SortMergeJoin" in get_physical_plan(
            dimension.attach(spark.range(5)), capsys
        )


def test_row_numbers_follow_sort_order(spark, either_plan):
    values = random.Random(2).sample(range(1000), 150)
    numbered = with_row_number(
        create_local_dataframe(spark, zip(values), "value long"),
        [desc("value")],
        "place",
    )
    assert sorted(collect_tuples(numbered, "place", "value")) == list(
        enumerate(sorted(values, reverse=True), start=1)
    )


def test_lag_lead_crosses_hot_key_split_boundaries(spark, either_plan):
    sequences = {
        "hot": list(range(0, 600, 3)),
        None: list(range(1, 150, 3)),
        "cold": [2, 500],
        "single": [5],
    }
    df = create_local_dataframe(
        spark,
        [(key, value) for key, values in sequences.items() for value in values],
        "key string, at long",
    )
    filtered_df = split_hot_keys(df, "key", "at").filter(~col("at").between(100, 300))
    expected = []
    for key, values in sequences.items():
        padded = [None, *(value for value in values if not 100 <= value <= 300), None]
        expected += [
            (key, padded[i], i, padded[i - 1], padded[i + 1])
            for i in range(1, len(padded) - 1)
        ]
    actual = with_lag_lead(filtered_df, "key", "at", ["at"])
    assert_same_rows(
        collect_tuples(actual, "key", "at", "position", "previous.at", "following.at"),
        expected,
    )


def test_latest_per_key_preserves_nulls_in_latest_row(spark):
    df = create_local_dataframe(
        spark,
        [("a", 1, "old", 5), ("a", 2, None, 1)],
        "key string, row_id long, text string, n long",
    )
    assert collect_tuples(latest_per_key(df, ["key"], n=F.sum("n"))) == [
        ("a", 2, None, 6)
    ]


def test_period_join_matches_timestamp_once_per_containing_interval(spark):
    rng = random.Random(8)
    starts = [rng.randrange(-(10**7), 10**7) for _ in range(40)]
    intervals = [
        (start, start + rng.choice([0, 1, 59, 86_400, 15_552_000]))
        for start in [0, 86_400, *starts]
    ]
    timestamps = sorted(
        {
            bound + offset
            for interval in intervals
            for bound in interval
            for offset in (-1, 0, 1)
        }
    )
    interval_periods = explode_covering_periods(
        create_local_dataframe(spark, intervals, "start long, end long"),
        col("start"),
        col("end"),
    )
    timestamp_periods = explode_containing_periods(
        create_local_dataframe(spark, zip(timestamps), "moment long"), col("moment")
    )
    expected = [
        (start, end, timestamp)
        for start, end in intervals
        for timestamp in timestamps
        if start <= timestamp < end
    ]
    assert sorted(
        collect_tuples(
            interval_periods.join(timestamp_periods, list(PERIOD_KEY)),
            "start",
            "end",
            "moment",
        )
    ) == sorted(expected)


def test_connected_components_handles_long_chains_and_large_stars(spark, either_plan):
    chain = random.Random(3).sample(range(-100, 100), 90)
    edges = [
        *pairwise(chain),
        *((1000, leaf) for leaf in range(1001, 1100)),
        (2000, 2001),
        (2001, 2000),
        (7000, 7000),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in collect_tuples(
        connected_components(
            create_local_dataframe(spark, edges, "node long, neighbour long")
        )
    ):
        nodes_by_component[component].add(node)
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    assert sorted(nodes_by_component.values(), key=len) == [
        {2000, 2001},
        set(chain),
        set(range(1000, 1100)),
    ]


def test_snapshot_uses_reliable_checkpoint(spark):
    df, row_count = snapshot(spark.range(7))
    assert row_count == 7
    assert b"ReliableCheckpointRDD" in df.rdd.toDebugString()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=limits.CHECKPOINT_DIR):
        limits.get_shared_dir(session)
