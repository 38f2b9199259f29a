"""Test physical plans for the pruning, pushdown and shuffle behaviour needed at scale."""

import re

import pytest

from holdfast.catalog import JOBS
from holdfast.plans.publication import column_totals
from holdfast.sources.tables import small_table
from holdfast.warehouse.layers import Warehouse


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def columns_read(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


def test_features_use_column_pruning_and_predicate_pushdown(spark, sample_dir, plan_of):
    plan = plan_of(
        Warehouse.open(spark, sample_dir).features.select("user_id", "total_revenue")
    )
    assert columns_read(plan) == {"user_id", "order_id", "status", "net_amount"}
    assert "In(status, [cancelled,completed,returned])" in plan
    assert "events_raw" not in plan


def test_slow_queries_pushes_down_latency_filter(spark, sample_dir, plan_of):
    plan = plan_of(JOBS["slow_queries"](spark, sample_dir))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(latency_ms", plan)


def test_slowest_per_fingerprint_applies_group_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(JOBS["slowest_per_fingerprint"](spark, sample_dir), "simple")
    assert "WindowGroupLimit" in plan[plan.rindex("Exchange") :]


def test_ranking_moves_only_slice_aggregates_to_a_single_partition(
    spark, sample_dir, plan_of
):
    plan = plan_of(Warehouse.open(spark, sample_dir).ranked_risks, "simple")
    _, *single_partition_subplans = re.split(
        "Exchange SinglePartition|Coalesce 1", plan
    )
    assert single_partition_subplans
    for subplan in single_partition_subplans:
        assert "HashAggregate(keys=[_slice" in subplan[: subplan.index("FileScan")]


@pytest.mark.parametrize(
    "name",
    [
        "latency_stats_hourly",
        "statement_shapes",
        "peak_concurrency",
        "repeated_statement_bursts",
        "rolling_active_users",
        "purchase_order_match",
        "cohort_retention",
    ],
)
def test_no_cross_join_single_partition_udf_or_broadcast(
    strained, sample_dir, plan_of, name
):
    plan = plan_of(JOBS[name](strained, sample_dir))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python|Broadcast", plan)


@pytest.mark.parametrize(
    "name", ["revenue_leakage", "monthly_revenue_movement", "dq_value_checks"]
)
def test_orders_are_not_shuffled_by_user_when_adaptive_broadcast_is_disabled(
    spark, sample_dir, plan_of, name
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    result = JOBS[name](session, sample_dir)
    result.collect()
    shuffle_pattern = (
        r"Input \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(user_id#\d+, \d+\)"
    )
    for shuffled_columns in re.findall(shuffle_pattern, plan_of(result)):
        assert not re.search("order_id|category|status", shuffled_columns)


def test_distinct_count_shuffles_only_the_counted_string_column(spark, plan_of):
    rows = [("a", "a", None, 1.5), ("A", "a", None, None), ("", None, None, 2.0)]
    df = small_table(
        spark, rows, "value string, kind string, note string, amount double"
    )
    totals = column_totals({"mixed": df, "numbers": df.select("amount")})
    shuffle_pattern = r"Input \[(\d+)\]: .*\nArguments: hashpartitioning\(.*\bvalue#"
    assert set(re.findall(shuffle_pattern, plan_of(totals))) == {"1"}
    assert sorted(map(tuple, totals.collect())) == [
        ("mixed", "amount", 3, 1, None, 3.5),
        ("mixed", "kind", 3, 1, 1, None),
        ("mixed", "note", 3, 3, 0, None),
        ("mixed", "value", 3, 0, 3, None),
        ("numbers", "amount", 3, 1, None, 3.5),
    ]
