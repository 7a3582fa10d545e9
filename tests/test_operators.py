"""Test the generic operators against brute-force implementations on random, skewed data."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from fractions import Fraction
from itertools import combinations, pairwise, product
from math import prod
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import sort_rows, get_physical_plan, collect_rows, collect_values
from vetload.operators import joins
from vetload.operators.components import with_connected_component
from vetload.operators.intervals import flag_covered, merge_intervals, peak_overlap
from vetload.operators.itemsets import find_frequent_itemsets
from vetload.operators.pagerank import pagerank
from vetload.operators.profiling import narrowed, profile_table
from vetload.operators.quantiles import exact_quantiles
from vetload.operators.ranking import top_n_per_group
from vetload.operators.sequences import find_events_within_gap, with_previous_number
from vetload.operators.sketches import find_frequent_values
from vetload.operators.spelling import find_one_edit_edges
from vetload.operators.subtotals import cube_distinct_counts
from vetload.operators.transitions import (
    get_distinct_items,
    count_transitions,
    encode_visit_bitmaps,
)

INTERVALS_SCHEMA = "key int, start timestamp_ntz, end timestamp_ntz"


@pytest.fixture
def random() -> Random:
    return Random(11)


def random_skewed_key(random: Random, num_keys: int = 20) -> int:
    return 0 if random.random() < 1 / 3 else random.randrange(num_keys)


def grid_timestamp(half_hours: int) -> datetime:
    """Return a timestamp on a coarse grid, so ties are common, starting just before the session time zone's DST gap."""
    return datetime(2024, 9, 7) + timedelta(minutes=30 * half_hours)


def random_intervals(random: Random) -> list[tuple]:
    starts = [random.randrange(1500) for _ in range(500)]
    return [
        (
            random_skewed_key(random),
            grid_timestamp(start),
            (
                None
                if random.random() < 0.01
                else grid_timestamp(start + random.randrange(1, 20))
            ),
        )
        for start in starts
    ]


def group_rows(rows) -> dict:
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(rest[0] if len(rest) == 1 else tuple(rest))
    return groups


def reference_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def test_merge_intervals_matches_sorted_sweep(spark, random):
    rows = random_intervals(random)
    gap = timedelta(hours=2)
    expected = []
    for key, start, end in sorted(
        (key, start, end or datetime.max) for key, start, end in rows
    ):
        if expected and expected[-1][0] == key and start - gap <= expected[-1][2]:
            _, start, max_end, parts = expected.pop()
            expected.append((key, start, max(end, max_end), parts + 1))
        else:
            expected.append((key, start, end, 1))

    intervals_df = spark.createDataFrame(rows, INTERVALS_SCHEMA).withColumn(
        "parts", F.lit(1)
    )
    merged = collect_rows(
        merge_intervals(intervals_df, ["key"], "start", "end", gap, {"parts": "sum"})
    )
    assert [
        (key, start, end or datetime.max, parts) for key, start, end, parts in merged
    ] == expected


def test_flag_covered_matches_brute_force(spark, random):
    rows = [
        *random_intervals(random),
        (None, grid_timestamp(0), None),
        (1, None, None),
        (2, grid_timestamp(900), grid_timestamp(5)),
    ]
    points = [
        (random_skewed_key(random), grid_timestamp(random.randrange(1600)))
        for _ in range(1500)
    ] + [(None, grid_timestamp(9)), (0, None)]

    def get_covering_ends(key, time):
        if key is None or time is None:
            return []
        return [
            end
            for row_key, start, end in rows
            if row_key == key and start and start <= time < (end or datetime.max)
        ]

    flagged_df = flag_covered(
        spark.createDataFrame(points, "key int, time timestamp_ntz"),
        spark.createDataFrame(rows, INTERVALS_SCHEMA),
        key="key",
        at="time",
        start="start",
        end="end",
        flags={"covered": "true", "by_open": "end IS NULL"},
    )
    assert collect_rows(flagged_df) == sort_rows(
        (*point, bool(get_covering_ends(*point)), None in get_covering_ends(*point))
        for point in points
    )


def test_peak_overlap_returns_earliest_maximum(spark, random):
    rows = random_intervals(random)
    expected = []
    for key, intervals in group_rows(rows).items():
        overlaps = {
            time: sum(start <= time < (end or datetime.max) for start, end in intervals)
            for time, _ in intervals
        }
        peak_at = max(sorted(overlaps), key=overlaps.get)
        expected.append(
            (
                key,
                len(intervals),
                sum(end is None for _, end in intervals),
                overlaps[peak_at],
                peak_at,
            )
        )
    assert collect_rows(
        peak_overlap(
            spark.createDataFrame(rows, INTERVALS_SCHEMA), ["key"], "start", "end"
        )
    ) == sorted(expected)


def test_previous_number_is_found_across_blocks(spark, random):
    rows = {
        (
            random_skewed_key(random, 3),
            random.randrange(-5, 9) * 65536 + random.randrange(-3, 3),
        )
        for _ in range(150)
    }
    expected = [
        (key, number, previous)
        for key, numbers in group_rows(rows).items()
        for previous, number in pairwise([None, *sorted(numbers)])
    ]
    numbers_df = spark.createDataFrame(list(rows), "key int, number bigint")
    assert collect_rows(
        with_previous_number(numbers_df, ["key"], "number")
    ) == sort_rows(expected)


def test_events_within_gap_are_found_across_time_buckets_and_tied_timestamps(
    spark, random
):
    max_gap = timedelta(minutes=30)
    event_ids = random.sample(range(-200_000, 200_000), 900)
    rows = [
        (
            random_skewed_key(random, 5),
            grid_timestamp(random_skewed_key(random, 300)),
            event_id,
        )
        for event_id in event_ids
    ]
    expected = [
        (key, time, event_id, previous_id)
        for key, events in group_rows(rows).items()
        for (previous_time, previous_id), (time, event_id) in pairwise(sorted(events))
        if time - previous_time <= max_gap
    ]
    events_df = spark.createDataFrame(rows, "key int, time timestamp_ntz, id bigint")
    assert collect_rows(
        find_events_within_gap(events_df, ["key"], "time", "id", max_gap)
    ) == sorted(expected)


@pytest.mark.parametrize("method", ["linear", "lower"])
def test_exact_quantiles_match_numpy(spark, random, method):
    samplers = (
        lambda: 5.0,
        lambda: 1000 + random.random(),
        lambda: random.uniform(-1e6, 1e6),
    )
    rows = [
        (random_skewed_key(random) or None, random.choice(samplers)())
        for _ in range(2000)
    ] + [(77, 1.5)]
    quantiles = {"least": 0.0, "median": 0.5, "high": 0.875, "most": 1.0}
    values_df = spark.createDataFrame(
        [*rows, (77, None), (78, None)], "key int, value double"
    )
    result_df = exact_quantiles(
        values_df, ["key"], "value", quantiles, interpolate=method == "linear"
    )
    assert {key: stats for key, *stats in result_df.collect()} == {
        key: pytest.approx(
            [len(values), *np.quantile(values, list(quantiles.values()), method=method)]
        )
        for key, values in group_rows(rows).items()
    }


def test_cube_distinct_counts_match_builtin_cube(spark, random):
    rows = {
        (
            random.choice("abc"),
            random.randrange(4),
            random_skewed_key(random, 90) or None,
        )
        for _ in range(300)
    }
    df = spark.createDataFrame(list(rows), "kind string, year int, animal int")
    expected_df = df.cube("kind", "year").agg(F.count_distinct("animal"))
    assert collect_rows(
        cube_distinct_counts(df, ["kind", "year"], "animal")
    ) == collect_rows(expected_df)


def test_top_n_per_group_applies_limit_before_shuffle(spark, random):
    rows = [
        (random_skewed_key(random) or None, number)
        for number in random.sample(range(9999), 300)
    ]
    top_df = top_n_per_group(
        spark.createDataFrame(rows, "key int, number int"), ["key"], ["number"], 3
    )
    assert collect_rows(top_df) == sort_rows(
        (key, number, rank)
        for key, numbers in group_rows(rows).items()
        for rank, number in enumerate(sorted(numbers)[:3], start=1)
    )
    assert "row_number(), 3, Partial" in get_physical_plan(top_df)


def test_connected_components_handle_long_chains_and_hubs(spark, random):
    nodes = random.sample(range(10_000), 700)
    chain = nodes[:300]
    spokes = nodes[300:500]
    rest = nodes[500:]
    edges = [*pairwise(chain), *((spokes[0], spoke) for spoke in spokes)]
    edges += [tuple(random.sample(rest, 2)) for _ in range(80)]
    components_df = with_connected_component(
        spark.createDataFrame([(node,) for node in nodes], "node int"),
        "node",
        spark.createDataFrame(edges + edges[:9], "one int, other int"),
    )
    assert set(
        map(
            frozenset,
            group_rows(collect_rows(components_df, "component", "node")).values(),
        )
    ) == reference_components(nodes, edges)


def test_one_edit_edges_yield_same_components_as_all_pairs_comparison(spark, random):
    def is_one_edit_apart(left: str, right: str) -> bool:
        short, long = sorted([left, right], key=len)
        if len(short) == len(long):
            return sum(a != b for a, b in zip(short, long)) == 1
        return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    long_text = "".join(random.choices("abc \n", k=1500))
    texts = {
        "".join(random.choices("aé🐾", k=random.randrange(5, 9))) for _ in range(250)
    }
    texts |= {
        long_text,
        long_text[:-1] + "x",
        "x" + long_text,
        long_text[:700] + "xy" + long_text[702:],
        "zw",
        "wz",
    }
    edges = collect_rows(
        find_one_edit_edges(
            spark.createDataFrame([(text,) for text in texts], "name string"), "name"
        )
    )
    assert all(is_one_edit_apart(*edge) for edge in edges)
    assert reference_components(texts, edges) == reference_components(
        texts, [pair for pair in combinations(texts, 2) if is_one_edit_apart(*pair)]
    )


def test_frequent_itemsets_match_brute_force(spark, random):
    baskets = [
        {random_skewed_key(random, 14) for _ in range(random.randrange(1, 7))}
        for _ in range(400)
    ] + [set(range(60))]
    counts = Counter(
        itemset
        for basket in baskets
        for size in (1, 2, 3)
        for itemset in combinations(sorted(basket), size)
    )
    support = {itemset: count / len(baskets) for itemset, count in counts.items()}
    expected = {
        (*itemset, None)[:3]: pytest.approx(
            (
                count,
                support[itemset],
                support[itemset] / prod(support[(x,)] for x in itemset),
            )
        )
        for itemset, count in counts.items()
        if len(itemset) > 1 and support[itemset] >= 1 / 80
    }
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    result_df = find_frequent_itemsets(
        spark.createDataFrame(rows, "basket int, item int"), 3, Fraction(1, 80)
    )
    assert {row[:3]: row[3:] for row in result_df.collect()} == expected


def test_transitions_count_each_subject_once_per_edge(spark, random):
    items = [-(2**63), -65, -1, 0, 1, 62, 63, 64, 5001, 2**63 - 1]
    days = [date(2024, 1, 1) + timedelta(days=5 * step) for step in range(30)]
    rows = [
        (random_skewed_key(random), random.choice(days), random.choice(items))
        for _ in range(400)
    ]
    transitions = {
        (subject, source, target)
        for subject, events in group_rows(rows).items()
        for (day, sources), (next_day, targets) in pairwise(
            sorted(group_rows(events).items())
        )
        for source, target in product(sources, targets)
        if (next_day - day).days <= 10 and source != target
    }
    bitmaps_df = encode_visit_bitmaps(
        spark.createDataFrame(rows, "animal int, dia date, service bigint")
    )
    assert {
        row[:2]: row.weight for row in count_transitions(bitmaps_df, 10).collect()
    } == Counter(transition[1:] for transition in transitions)
    assert collect_values(get_distinct_items(bitmaps_df), "item") == items


@pytest.mark.parametrize("link_count", [0, 150])
def test_pagerank_matches_stationary_distribution(spark, random, link_count):
    num_nodes = 25
    weights = np.zeros((num_nodes, num_nodes))
    for _ in range(link_count):
        weights[
            random.randrange(num_nodes - 4), random_skewed_key(random, num_nodes - 2)
        ] += random.randrange(1, 9)
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0,
        0.85 * weights / np.maximum(out_weights, 1) + 0.15 / num_nodes,
        1 / num_nodes,
    )

    edges = [
        (int(source), int(target), int(weights[source, target]))
        for source, target in np.argwhere(weights)
    ]
    edges = spark.createDataFrame(edges, "source bigint, target bigint, weight bigint")
    scores = [
        score
        for _, score in collect_rows(
            pagerank(spark.range(num_nodes).toDF("node"), edges)
        )
    ]
    assert scores == pytest.approx(
        np.linalg.matrix_power(transition_matrix, 500)[0], abs=1e-10
    )


def test_frequent_values_stay_within_error_bounds_when_sketch_overflows(spark):
    skewed_value_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 150 = 1 THEN -2 WHEN id % 300 = 2 THEN -3 ELSE id END AS value"
    df = spark.range(300_000).selectExpr(skewed_value_expr)
    result = find_frequent_values(df.union(df.selectExpr("NULL")), 0.005).collect()
    assert {row.value: row.estimate for row in result} == pytest.approx(
        {-1: 100_000, -2: 2000}, abs=300
    )
    assert {row.total for row in result} == {300_000}


def test_skew_safe_left_join_salts_null_keys_without_matching_them(
    spark, nothing_is_small, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(400).selectExpr("id", "IF(id < 3, id, NULL) AS key")
    colliding_keys_df = spark.range(400).selectExpr(
        "xxhash64(id) AS key", "'decoy' AS label"
    )
    joined_df = joins.skew_safe_left_join(
        df,
        colliding_keys_df.union(spark.range(2).selectExpr("id", "'found'")),
        "key",
        ["id"],
    )
    rows = collect_rows(
        joined_df.withColumn("task", F.spark_partition_id()), "label", "task"
    )
    assert Counter(label for label, _ in rows) == {"found": 2, None: 398}
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 150


def test_broadcast_hint_is_only_applied_within_limits(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    small_df = spark.range(10)
    large_df = spark.range(10**9)
    cases = {
        joins.broadcast_if_small(small_df): True,
        joins.broadcast_if_small(large_df): False,
        joins.broadcast_if_small(small_df, small_df, large_df): False,
        joins.broadcast_if_few(small_df, 10): True,
        joins.broadcast_if_few(small_df.alias("counted"), 10**9): False,
    }
    for right_df, expected in cases.items():
        assert (
            "BroadcastHashJoin"
            in get_physical_plan(spark.range(5).join(right_df, "id"))
        ) == expected


@pytest.mark.parametrize(
    ("blocks", "kept"), [(5, [-9, 3, 6]), (4, [-9, 0, 1, 2, 3, 4, 5, 6])]
)
def test_prefilter_uses_exact_keys_or_falls_back_to_key_blocks(
    spark, nothing_is_small, monkeypatch, blocks, kept
):
    monkeypatch.setattr(joins, "FILTER_BLOCKS", blocks)
    keys_df = spark.createDataFrame(
        [(-9,), (3,), (6,), (6,), (6,), (None,)], "pointer bigint"
    )
    assert (
        collect_values(
            joins.prefilter_by_keys(spark.range(-20, 20), "id", keys_df), "id"
        )
        == kept
    )
    assert joins.prefilter_by_keys(spark.range(10), "id", keys_df.limit(0)).isEmpty()


def test_integer_downcasting_at_type_boundaries(spark):
    types_by_range = {
        (0, 127): ("uint8", "tinyint"),
        (0, 254): ("uint8", "smallint"),
        (0, 255): ("uint16", "smallint"),
        (-127, 126): ("int8", "tinyint"),
        (-128, 0): ("int16", "tinyint"),
        (0, 2**32 - 2): ("uint32", "bigint"),
        (0, 2**32 - 1): ("int64", "bigint"),
        (-(2**31), 0): ("int64", "int"),
        (1, None): ("float32", "tinyint"),
        (None, None): ("float32", "bigint"),
    }
    df = spark.createDataFrame(
        list(zip(*types_by_range)),
        ", ".join(f"`c.{i}` bigint" for i in range(len(types_by_range))),
    )
    labels = [label for _, label in collect_rows(profile_table(df), "coluna", "rotulo")]
    narrowed_df = narrowed(df)
    assert list(zip(labels, dict(narrowed_df.dtypes).values())) == list(
        types_by_range.values()
    )
    assert collect_rows(narrowed_df) == collect_rows(df)


def test_string_column_is_categorical_when_distinct_ratio_is_below_half(spark):
    df = spark.createDataFrame(list(zip("aaaabb", "aabbcc")), "few string, many string")
    assert collect_rows(profile_table(df), "coluna", "distintos", "rotulo") == [
        ("few", 2, "category"),
        ("many", 3, "object"),
    ]


def test_doubles_are_downcast_only_on_request(spark):
    df = spark.range(1).selectExpr("1.5D AS ratio", "1.5 AS money")
    assert narrowed(df).dtypes == df.dtypes
    assert narrowed(df, floats=True).dtypes == [
        ("ratio", "float"),
        ("money", "decimal(2,1)"),
    ]
