"""Tests comparing the generic operators with plain Spark or Python equivalents on skewed data."""

from __future__ import annotations

from collections import defaultdict
from itertools import groupby, pairwise, zip_longest
from random import Random
from statistics import median, median_low

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    last,
    lead,
    rank,
    spark_partition_id,
    udf,
    when,
)

from ratevault.operators.asof import as_of_join
from ratevault.operators.graphs import (
    connected_components,
    find_distinct_cliques,
    join_cohorts_in_blocks,
    count_neighbours,
)
from ratevault.operators.joins import lookup_join, prefilter_history
from ratevault.operators.ordered import SLICE_COLUMN, OrderedGroups
from ratevault.operators.ranks import compute_medians, with_rank
from ratevault.operators.runs import find_equal_value_runs
from ratevault.operators.sizes import (
    fits_broadcast,
    get_input_sizes,
    repartition_if_small,
)
from ratevault.operators.skew import group_hash, find_hot_group_hashes
from ratevault.operators.smoothing import smooth_exponentially
from ratevault.sources.scratch import materialize
from tests.support.compare import assert_rows_equal, collect_rows


def time_ordered_window() -> WindowSpec:
    return Window.partitionBy("key").orderBy("time")


def make_materialized_df(spark, rows: list[tuple], *columns: str) -> DataFrame:
    return materialize(spark.createDataFrame(pa.table(dict(zip(columns, zip(*rows))))))


def make_skewed_series(hot_row_count: int) -> dict[str, list[int]]:
    """Generate 60 short series, one series with occasional step changes and one constant series."""
    rng = Random(7)
    short_series = {
        f"short {n}": [rng.randint(1, 3) for _ in range(n % 20 + 1)] for n in range(60)
    }
    step_series = [
        value
        for _ in range(hot_row_count)
        for value in [rng.randint(1, 900)] * rng.choice([1, 1, 2, 30])
    ]
    return short_series | {
        "busy": step_series[:hot_row_count],
        "frozen": [5] * (hot_row_count // 3),
    }


@pytest.fixture(scope="module", params=[6, 3000], ids=["even", "skewed"])
def values(request):
    return make_skewed_series(request.param)


@pytest.fixture(scope="module")
def rows(spark, values):
    records = [
        (key, time, value)
        for key, group in values.items()
        for time, value in enumerate(group)
    ]
    return make_materialized_df(spark, records, "key", "time", "value")


@pytest.fixture(scope="module")
def groups(rows):
    return OrderedGroups(rows, ["key"], ["time"])


def test_only_hot_groups_are_split_and_slice_size_is_bounded(groups, values):
    slice_counts = collect_rows(groups.rows.groupBy("key", SLICE_COLUMN).count())
    split_keys = {key for key, slice_id, _ in slice_counts if slice_id is not None}
    assert split_keys == {key for key, group in values.items() if len(group) >= 1000}
    assert max(size for *_, size in slice_counts) < 150


def test_rows_with_equal_timestamps_are_split_by_tie_breaker(spark):
    tied_df = spark.range(5000).selectExpr(
        "'k' AS key", "timestamp_micros(1500001) AS time", "md5(string(id)) AS id"
    )
    slice_counts_df = (
        OrderedGroups(tied_df, ["key"], ["time", "id"])
        .rows.groupBy(SLICE_COLUMN)
        .count()
    )
    assert slice_counts_df.agg(F.max("count")).first()[0] < 150


def test_lag_and_lead_match_plain_window(groups, rows):
    assert_rows_equal(
        groups.with_previous(before="value"),
        rows.withColumn("before", lag("value").over(time_ordered_window())),
    )
    assert_rows_equal(
        groups.with_next(after="time"),
        rows.withColumn("after", lead("time").over(time_ordered_window())),
    )


@pytest.mark.parametrize(
    "time",
    [
        "timestamp_micros((id - 1500) * 300000000000007)",
        "TIMESTAMP_NTZ '2024-03-10 02:30' + INTERVAL 1 MICROSECOND * id",
        "date_from_unix_date(id - 1500)",
        "CAST(99999999999999 AS decimal(20,6)) + CAST(id AS decimal(5,0)) * 0.000001",
        "id / 7",
        "concat(char(id % 40), '😀\"', id)",
        "nullif(id, 0)",
    ],
)
def test_lag_crosses_slice_boundaries_for_any_sort_key_type(strained, time):
    df = strained.range(3000).selectExpr(
        "if(id % 3 = 0, NULL, 'k') AS key", f"{time} AS time", "id"
    )
    actual_df = OrderedGroups(df, ["key"], ["time"]).with_previous(before="id")
    assert_rows_equal(
        actual_df.select("id", "before"),
        df.select("id", lag("id").over(time_ordered_window())),
    )


def test_identical_rows_on_slice_boundary_are_not_dropped_or_duplicated(spark):
    df = spark.range(3000).selectExpr("'k' AS key", "nullif(id div 100, 0) AS time")
    groups = OrderedGroups(df, ["key"], ["time"])
    assert_rows_equal(
        groups.with_previous(before="time"),
        df.withColumn("before", lag("time").over(time_ordered_window())),
    )
    assert_rows_equal(
        groups.with_next(after="time"),
        df.withColumn("after", lead("time").over(time_ordered_window())),
    )


def test_groups_differing_only_in_null_key_position_are_split_separately(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 2 = 0, 'k', NULL) AS a", "if(id % 2 = 0, NULL, 'k') AS b", "id"
    )
    actual_df = OrderedGroups(df, ["a", "b"], ["id"]).with_next(after="id")
    assert_rows_equal(
        actual_df.select("id", "after"), zip_longest(range(3000), range(2, 3000))
    )


def test_running_and_group_totals_match_plain_window(groups, rows):
    totals = (
        F.sum("value").over(window)
        for window in (time_ordered_window(), Window.partitionBy("key"))
    )
    assert_rows_equal(groups.with_totals("value"), rows.select("*", *totals))


def test_forward_fill_crosses_all_null_slices(rows):
    sparse_df = rows.withColumn("value", when(col("time") % 700 == 3, col("time")))
    expected_df = sparse_df.withColumn(
        "value", last("value", ignorenulls=True).over(time_ordered_window())
    )
    assert_rows_equal(
        OrderedGroups(sparse_df, ["key"], ["time"]).fill_forward("value"), expected_df
    )


def test_runs_are_merged_across_slices(groups, values):
    expected = []
    for key, group in values.items():
        for value, run in groupby(range(len(group)), group.__getitem__):
            times = list(run)
            next_run_start = times[-1] + 1 if times[-1] + 1 < len(group) else None
            expected.append(
                (key, value, times[0], times[-1], len(times), next_run_start)
            )
    assert_rows_equal(find_equal_value_runs(groups, "value"), expected)


@pytest.mark.parametrize("alpha", [0.001, 0.2, 0.999])
def test_exponential_smoothing_matches_recurrence(rows, values, alpha):
    expected = []
    for key, group in values.items():
        level = float(group[0])
        for time, value in enumerate(group):
            level = alpha * value + (1 - alpha) * level
            expected.append((key, time, value, level))
    assert_rows_equal(
        smooth_exponentially(rows, ["key"], "time", "value", alpha), expected
    )


def test_medians_are_exact(rows, values):
    expected = [
        (key, len(group), median_low(group), float(median(group)))
        for key, group in values.items()
    ]
    assert_rows_equal(compute_medians(rows, ["key"], "value"), expected)


def test_equal_values_share_a_rank(rows):
    expected_df = rows.withColumn(
        "rank", rank().over(Window.partitionBy("key").orderBy("value"))
    )
    assert_rows_equal(with_rank(rows, ["key"], "value", "rank"), expected_df)


def test_as_of_join_matches_latest_row_at_or_before_query_time(spark):
    prices = [("a", time, time * 2) for time in range(10, 1000, 37)] + [("b", 500, 1)]
    times = [None, 9, 10, *[47] * 400, *range(0, 1200, 3)]
    queries = [
        (query_id, key, time)
        for query_id, time in enumerate(times)
        for key in ("a", "b", "c")
    ]

    def get_price_as_of(key, time):
        return max(
            (row[1:] for row in prices if row[0] == key and row[1] <= (time or 0)),
            default=(None, None),
        )

    left_df = make_materialized_df(spark, queries, "id", "key", "asked")
    right_df = make_materialized_df(spark, prices, "key", "set", "price")
    assert_rows_equal(
        as_of_join(left_df, right_df, ["key"], "asked", "set"),
        [(*row, *get_price_as_of(*row[1:])) for row in queries],
    )


@pytest.fixture(scope="module")
def skewed_join(strained):
    facts_df = strained.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    )
    return facts_df, strained.range(0, 6000, 2).selectExpr("id AS key", "-id AS name")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed_join, how):
    facts_df, lookup_df = skewed_join
    assert_rows_equal(
        lookup_join(facts_df, lookup_df, "key", how),
        facts_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("identical", [False, True])
def test_lookup_join_distributes_hot_key_across_partitions(spark, identical):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    facts_df = session.range(6000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    if identical:
        facts_df = materialize(facts_df.drop("id"))
    joined_df = lookup_join(facts_df, session.range(6000).toDF("key"), "key")
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 6000 / 5
    )


def test_hot_key_detection_samples_files_of_large_table(spark, tmp_path):
    for file_index in range(100):
        keys = [
            0 if key % 3 == 0 else key
            for key in range(file_index * 300, file_index * 300 + 300)
        ]
        pq.write_table(pa.table({"key": keys}), tmp_path / f"{file_index}.parquet")
    facts_df = spark.read.parquet(str(tmp_path))
    rows_scanned = spark.sparkContext.accumulator(0)
    instrumented_df = facts_df.filter(
        udf(lambda key: rows_scanned.add(1) is None, "boolean")("key")
    )

    hot_hashes = find_hot_group_hashes(
        instrumented_df, ["key"], searched_bytes=sum(get_input_sizes(facts_df)) // 4
    )
    assert_rows_equal(
        zip(hot_hashes),
        facts_df.filter("key = 0").select(group_hash(["key"])).distinct(),
    )
    assert 0 < rows_scanned.value < 30_000 * 0.6


def test_only_inputs_of_known_small_size_are_broadcast(spark):
    assert fits_broadcast(materialize(spark.range(10)))
    assert not fits_broadcast(spark.range(10**9).filter("id < 10"))
    assert not fits_broadcast(
        spark.createDataFrame(spark.sparkContext.parallelize([(1,)]), "id bigint")
    )


def test_only_small_inputs_are_repartitioned(spark):
    small_df = spark.range(100, numPartitions=1)
    large_df = spark.range(10**12)
    assert (
        repartition_if_small(small_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert repartition_if_small(large_df) is large_df


def test_repartition_is_skipped_only_for_known_evenly_sized_files(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    path = str(tmp_path / "table")
    spark.range(cores, numPartitions=cores).write.parquet(path)
    even_df = spark.read.parquet(path)
    spark.range(100_000, numPartitions=1).write.mode("append").parquet(path)
    skewed_df = spark.read.parquet(path)
    no_files_df = spark.range(100)
    skipped = [
        repartition_if_small(df, by_files=True) is df
        for df in (even_df, skewed_df, no_files_df)
    ]
    assert skipped == [True, cores <= 2, False]


def test_history_is_filtered_to_per_key_time_ranges(spark):
    history_df = spark.range(30).selectExpr("id % 3 AS key", "id div 3 AS time")
    time_ranges_df = make_materialized_df(
        spark, [(0, 2, 3), (1, 8, None)], "key", "since", "until"
    )
    assert_rows_equal(
        prefilter_history(history_df, "time", time_ranges_df),
        [(0, 2), (0, 3), (1, 8), (1, 9)],
    )


def test_long_chain_and_star_each_form_one_connected_component(spark):
    chain = [f"chain {n}" for n in range(200)]
    star = [f"star {n}" for n in range(50)]
    edges = [*pairwise(chain), *((node, star[0]) for node in star[1:])]
    members = defaultdict(set)
    for node, component in collect_rows(
        connected_components(make_materialized_df(spark, edges, "a", "b"))
    ):
        members[component].add(node)
    assert sorted(members.values(), key=len) == [set(star), set(chain)]


def test_counts_neighbours_in_large_clique_without_enumerating_pairs(spark):
    nodes_df = spark.range(200_000)
    memberships_df = nodes_df.selectExpr("-1 AS meeting", "id").union(
        nodes_df.selectExpr("id div 20", "id")
    )
    counts_df = count_neighbours(
        find_distinct_cliques(memberships_df, "id", ["meeting"])
    )
    assert_rows_equal(
        counts_df.groupBy("neighbour_count").count(), [(199_999, 200_000)]
    )


@pytest.mark.parametrize("small_clique", [1, 5, 100])
def test_neighbours_in_overlapping_cliques_are_counted_once(spark, small_clique):
    rng = Random(3)
    cliques = [
        rng.sample(range(60), size) for size in (1, 2, 2, 2, 3, 3, 5, 6, 20, 25, 30)
    ] * 2
    neighbours = defaultdict(set)
    for clique in cliques:
        for node in clique:
            neighbours[node].update(clique)

    memberships_df = make_materialized_df(
        spark,
        [(n, node) for n, clique in enumerate(cliques) for node in clique * 2],
        "meeting",
        "who",
    )
    counts_df = count_neighbours(
        find_distinct_cliques(memberships_df, "who", ["meeting"]), small_clique
    )
    assert_rows_equal(
        counts_df,
        [
            (node, len(adjacent) - 1)
            for node, adjacent in neighbours.items()
            if len(adjacent) > 1
        ],
    )


def test_blockwise_neighbour_counts_are_exact_for_large_overlapping_cliques(spark):
    rng = Random(4)
    cliques = [rng.sample(range(400), 60) for _ in range(12)]
    cliques += [clique[:30] for clique in cliques]
    memberships_df = make_materialized_df(
        spark,
        [(n, node) for n, clique in enumerate(cliques) for node in clique],
        "meeting",
        "who",
    )
    counts_df = count_neighbours(
        find_distinct_cliques(memberships_df, "who", ["meeting"]), block=8
    )
    nodes = set().union(*cliques)
    assert_rows_equal(
        counts_df,
        [
            (
                node,
                len(set().union(*(clique for clique in cliques if node in clique))) - 1,
            )
            for node in nodes
        ],
    )


def test_cohort_join_splits_clique_across_blocks(spark):
    memberships_df = spark.range(200).selectExpr("'clique' AS clique", "id AS cohort")
    pairs_df = join_cohorts_in_blocks(
        memberships_df, memberships_df.toDF("clique", "other_cohort"), block=20
    )
    block_sizes = [
        size for *_, size in pairs_df.groupBy("row", "column").count().collect()
    ]
    assert (
        sum(block_sizes)
        == pairs_df.select("cohort", "other_cohort").distinct().count()
        == 200**2
        > 25 * max(block_sizes)
    )
