"""Test distributed operators against brute-force results, with and without broadcast joins."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, when

from holdfast.operators import joins
from holdfast.operators.graphs import connected_components, find_roots
from holdfast.operators.joins import SALT, Salting, lookup_join
from holdfast.operators.nearest import nearest_join
from holdfast.operators.quantiles import percentiles
from holdfast.operators.running import (
    with_dense_rank,
    with_row_numbers,
    with_running_totals,
)
from holdfast.operators.runs import find_runs
from holdfast.operators.selection import overall_percentile, values_at
from holdfast.sources.tables import small_table
from tests.compare import assert_same_rows


@pytest.fixture
def chance() -> random.Random:
    return random.Random(7)


def random_skewed_key(rng: random.Random, limit: int, hot: int = 5) -> int:
    """Return the hot key with probability 1/3, otherwise a random integer in [0, limit)."""
    return hot if rng.random() < 1 / 3 else rng.randrange(limit)


def test_grouped_percentiles_are_exact(strained, chance):
    groups = {
        None: [chance.randrange(-1000, 1000) for _ in range(500)],
        "one value": [3],
        "mostly ties": [random_skewed_key(chance, 10) for _ in range(300)],
        "one band": [10**9 + chance.randrange(50) for _ in range(101)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = small_table(
        strained, [*rows, ("only null", None)], "name string, value bigint"
    )
    percents = [0, 50, 95, 100]
    assert_same_rows(
        percentiles(df, "value", ["name"], percents).collect(),
        [
            (
                name,
                len(values),
                sum(values),
                *(round(100 * p) for p in np.percentile(values, percents)),
            )
            for name, values in groups.items()
        ],
    )


def test_values_at_selects_every_rank_across_bigint_range(spark, chance):
    groups = {
        "near powers of two": [
            sign * (2**power + offset)
            for sign in (1, -1)
            for power in (8, 29, 53, 62)
            for offset in (-(2 ** (power - 8)) - 1, -2, -1, 0, 1)
        ],
        "extremes": [-(2**63), 2**63 - 1, 0, 0, 1, -1],
        "ties": [random_skewed_key(chance, 10**7) for _ in range(50)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = small_table(spark, rows, "name string, value bigint")
    assert values_at(df, "value", ["name"], lambda n: range(1, n + 1)) == {
        (name,): (len(values), sorted(values)) for name, values in groups.items()
    }


def test_overall_percentile_interpolates_and_returns_none_for_empty_input(spark):
    assert (
        overall_percentile(spark.range(100_000), col("id") * 7, 95) == 99_999 * 95 * 7
    )
    assert overall_percentile(spark.range(0), col("id"), 95) is None


def test_row_numbers_and_running_totals_continue_across_partitions(strained, chance):
    rows = [
        (key, random_skewed_key(chance, 50), chance.choice(["a", "b", None]))
        for key in range(600)
    ]
    rows += [(600, 99, "only at both ends"), (601, -1, "only at both ends")]
    df = small_table(strained, rows, "key int, value bigint, part string")
    order = [desc("value"), asc("key")]

    ranks = []
    totals = []
    counts = Counter()
    total = 0
    sizes = Counter(part for *_, part in rows)
    grand_total = sum(value for _, value, _ in rows)
    for key, value, part in sorted(rows, key=lambda row: (-row[1], row[0])):
        counts[part] += 1
        total += value
        ranks.append(
            (key, value, part, counts[part], counts.total(), sizes[part], len(rows))
        )
        totals.append((key, value, part, total, grand_total))
    assert_same_rows(
        with_row_numbers(df, order, place=["part"], rank=[]).collect(), ranks
    )
    assert_same_rows(
        with_running_totals(df, order, total=col("value")).collect(), totals
    )


def test_ties_spanning_partitions_share_one_dense_rank(strained, chance):
    values = [*[25] * 500, *(chance.randrange(50) for _ in range(100))]
    df = small_table(strained, list(enumerate(values)), "key int, value int")
    distinct_desc = sorted(set(values), reverse=True)
    assert_same_rows(
        with_dense_rank(df, "value", "key", "rank").collect(),
        [
            (key, value, distinct_desc.index(value) + 1)
            for key, value in enumerate(values)
        ],
    )


def test_salting_applies_only_to_hot_keys(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    df = spark.range(9000).withColumn("key", key)
    salting = Salting.measure(df, ["key"])
    bucket_sizes = salting.scatter(df).groupBy("key", SALT).count()
    assert bucket_sizes.agg(F.max("count")).first()[0] < 200
    assert (
        salting.replicate(df.select("key").distinct()).count() == 6000 + salting.salts
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join_when_key_types_differ(strained, chance, how):
    rows = [
        (row_id, chance.choice([random_skewed_key(chance, 40), None]))
        for row_id in range(400)
    ]
    df = small_table(strained, rows, "number int, key bigint")
    labels = [(key, f"label {key}") for key in [None, *range(20)]]
    lookup = small_table(strained, labels, "key int, label string")
    assert_same_rows(
        lookup_join(df, lookup, ["key"], how).collect(),
        df.join(lookup, "key", how).collect(),
    )


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_joins_between_stored_and_changed_keys_are_null_safe(request, session):
    spark = request.getfixturevalue(session)
    old = {None, *range(1000)}
    new = {None, *range(950, 1050)}
    stored = small_table(spark, [(key,) for key in old], "key bigint")
    changes = small_table(spark, [(key,) for key in new], "key int")

    def count_keys(df):
        return Counter(row.key for row in df.collect())

    assert count_keys(joins.semi_join_changes(stored, changes, ["key"])) == Counter(
        old & new
    )
    assert count_keys(joins.anti_join_changes(stored, changes, ["key"])) == Counter(
        old - new
    )
    assert count_keys(joins.filter_new_keys(changes, stored, ["key"])) == Counter(
        new - old
    )


def test_hot_key_detection_depends_on_shuffle_partition_count(spark):
    def count_hot_keys(num_partitions: int) -> int:
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        key = when(col("id") % 1000 == 0, -1).otherwise(col("id")).alias("key")
        return len(
            Salting.measure(session.range(100_000).select(key), ["key"]).hot_hashes
        )

    assert (count_hot_keys(8), count_hot_keys(20_000)) == (0, 1)


def test_nearest_join_prefers_earlier_match_on_ties(strained, chance):
    def random_key_and_ts():
        return (
            chance.choice([1, 1, 2, None]),
            random_skewed_key(chance, 800, hot=400) - 400,
        )

    left_rows = [(row_id, *random_key_and_ts()) for row_id in range(500)] + [
        (-1, 1, None)
    ]
    right_rows = list({random_key_and_ts() for _ in range(300)})
    matched_df = nearest_join(
        small_table(strained, left_rows, "number int, key int, at bigint"),
        small_table(strained, right_rows, "key int, at bigint"),
        "key",
        "at",
        tolerance=3,
    )

    def find_nearest(key, left_ts):
        if key is None or left_ts is None:
            return None
        candidates = [
            ts
            for right_key, ts in right_rows
            if right_key == key and abs(ts - left_ts) <= 3
        ]
        return min(candidates, key=lambda ts: (abs(ts - left_ts), ts), default=None)

    assert_same_rows(
        matched_df.select("number", "match.at").collect(),
        [(row_id, find_nearest(key, ts)) for row_id, key, ts in left_rows],
    )


def test_find_runs_merges_across_multiple_periods(spark, chance):
    points = [(chance.choice("ab"), chance.randrange(-400, 400), 1) for _ in range(500)]
    points += [("endless", ts, 1) for ts in range(0, 300, 3)]
    expected = []
    for key, ts, _ in sorted(points):
        if expected and expected[-1][0] == key and ts - expected[-1][2] <= 3:
            expected[-1][2:] = [ts, expected[-1][3] + 1]
        else:
            expected.append([key, ts, ts, 1])

    df = small_table(spark, points, "key string, at bigint, size bigint")
    runs = find_runs(df, ["key"], "at", 3, ["size"], period=30, wanted=col("size") >= 4)
    assert_same_rows(runs.collect(), [run for run in expected if run[3] >= 4])


@pytest.mark.parametrize("length", [1, 2, 9, 64])
def test_find_roots_resolves_chains_and_returns_null_for_cycles(spark, length):
    chain = {node: node - 1 for node in range(1, length + 1)}
    cyclic = {100: 100, 101: 102, 102: 103, 103: 101, 104: 101}
    edges = small_table(
        spark, list((chain | cyclic).items()), "node bigint, parent bigint"
    )
    assert_same_rows(
        find_roots(edges).collect(),
        [
            *((node, 0, node) for node in chain),
            *((node, None, None) for node in cyclic),
        ],
    )


def test_connected_components_handles_long_paths_and_large_star_graphs(spark, chance):
    path = chance.sample(range(100), 100)
    edges = [
        *zip(path, path[1:], strict=False),
        *((399, leaf) for leaf in range(200, 300)),
    ]
    edges += [
        (chance.randrange(500, 600), chance.randrange(500, 600)) for _ in range(60)
    ]
    components = defaultdict(set)
    for src, dst in edges:
        merged = components[src] | components[dst] | {src, dst}
        components.update(dict.fromkeys(merged, merged))
    assert_same_rows(
        connected_components(
            small_table(spark, edges, "node int, other int")
        ).collect(),
        [
            (node, min(members))
            for node, members in components.items()
            if node != min(members)
        ],
    )
