"""Tests for business rules, using handwritten inputs and manually calculated expected values."""

from datetime import date

import pytest

from holdfast.sources.store import Store
from holdfast.sources.tables import small_table
from holdfast.warehouse import jobs, rules
from holdfast.warehouse.layers import Warehouse
from holdfast.warehouse.revenue import with_risk
from holdfast.warehouse.scoring import (
    SUB_SCORES,
    segment_of,
    weighted_score,
    with_scores,
)
from holdfast.warehouse.views import needs_contact
from tests.inputs import event, order, user, write_inputs


def collect_by_user_id(df) -> dict:
    return {row.user_id: row for row in df.collect()}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> Warehouse:
    user_ids = ("mixed", "ahead", "ancient", "refunded", "undated", "idle")
    duplicate_order = order("1", "mixed", "2025-06-01", 100.10)
    data_dir = write_inputs(
        tmp_path_factory.mktemp("shop"),
        users_raw=[*map(user, user_ids), user("mixed")],
        orders_raw=[
            duplicate_order,
            duplicate_order,
            order("2", "mixed", "2025-06-04", 50.0, status="returned"),
            order("3", "mixed", "2025-06-10", None, status="cancelled"),
            order("4", "mixed", "2025-06-11", 999.0, status="pending"),
            order("5", "mixed", "2025-06-12", 999.0, status="Completed"),
            order("6", None, "2025-06-20"),
            order("7", "ahead", "2025-06-23", status="cancelled"),
            order("8", "ancient", "1970-01-01"),
            order("9", "refunded", "2025-05-21", -40.0, status="returned"),
            order("10", "undated", None),
            order("11", "stranger", "2025-06-01"),
        ],
        events_raw=[
            event(
                "1",
                "mixed",
                "2025-06-25",
                "purchase",
                session_id="s",
                duration_sec=-1.0,
            ),
            event("2", "mixed", None, "add_to_cart", session_id="s", duration_sec=5.0),
            event("3", "mixed", "2025-06-02", " page_view"),
            event("4", "idle", "2025-06-19"),
            event("5", "stranger", "2025-06-19"),
        ],
    )
    return Warehouse.open(spark, data_dir)


@pytest.fixture(scope="module")
def features(shop) -> dict:
    return collect_by_user_id(shop.features)


@pytest.fixture(scope="module")
def scores(shop) -> dict:
    return collect_by_user_id(shop.scores)


def test_snapshot_date_includes_guest_orders_and_excludes_cancelled_orders(shop):
    assert shop.snapshot_date == date(2025, 6, 20)


def test_order_features_include_returns_and_cancellations_but_not_duplicates(features):
    mixed = features["mixed"]
    assert (mixed.frequency, mixed.return_count, mixed.cancel_count) == (3, 1, 1)
    assert (mixed.total_revenue, mixed.avg_order_value) == (150.10, 75.05)
    assert (mixed.recency_days, mixed.avg_order_gap_days) == (10, 4.5)


def test_event_features_count_undated_events_and_ignore_null_sessions_and_durations(
    features,
):
    mixed, idle = features["mixed"], features["idle"]
    assert (mixed.total_events, mixed.total_sessions, mixed.total_time_sec) == (
        3,
        1,
        4.0,
    )
    assert (mixed.purchase_events, mixed.cart_events, mixed.pageview_events) == (
        1,
        1,
        0,
    )
    assert (mixed.days_since_event, idle.total_sessions, idle.total_time_sec) == (
        -5,
        0,
        0.0,
    )


def test_all_known_users_have_features_but_scoring_requires_dated_orders(
    features, scores
):
    idle = features["idle"]
    undated = features["undated"]
    assert (idle.recency_days, idle.frequency, idle.last_order_date) == (
        rules.MISSING_DAYS_SENTINEL,
        0,
        None,
    )
    assert (undated.recency_days, undated.frequency) == (rules.MISSING_DAYS_SENTINEL, 1)
    assert features["ancient"].recency_days > rules.MISSING_DAYS_SENTINEL
    assert "stranger" not in features
    assert set(scores) == {"mixed", "ahead", "refunded"}


def test_sub_scores_are_not_clamped_for_negative_recency_and_revenue(scores):
    # The 95th percentiles are 28 days for recency and 136.09 for revenue.
    assert scores["ahead"].recency_score == -10.71
    assert (scores["refunded"].recency_score, scores["refunded"].monetary_score) == (
        100,
        129.39,
    )


@pytest.mark.parametrize(
    ("sub_scores", "expected"),
    [
        ((100.0, 62.5, 0.0, 40.0), (61.63, "High Risk")),
        ((60.0, 59.98, 60.0, 60.0), (60.0, "High Risk")),
        ((80.0, 79.97, 80.0, 80.0), (79.99, "High Risk")),
        ((80.0, 79.98, 80.0, 80.0), (80.0, "Churned")),
        ((35.0, 34.98, 35.0, 35.0), (35.0, "At Risk")),
        ((-0.05, 0.06, 0.0, 0.0), (-0.01, "Active")),
        ((100.0, 100.0, 100.0, None), (None, "Active")),
    ],
)
def test_segment_is_assigned_from_exactly_rounded_score(spark, sub_scores, expected):
    input_df = small_table(
        spark, [sub_scores], ", ".join(f"{name} double" for name in SUB_SCORES)
    )
    score = weighted_score(rules.WEIGHTS)
    assert input_df.select(score, segment_of(score)).first() == expected


@pytest.mark.parametrize(
    ("customer", "expected"),
    [
        ((4999.99, 50.0, "At Risk"), (2500.0, 625.0, "Bronze", "Retain")),
        ((0.03, 50.0, "At Risk"), (0.02, 0.0, "Bronze", "Retain")),
        ((5000.0, 70.0, "High Risk"), (3500.0, 875.0, "Silver", "Retain_Urgent")),
        ((9999.99, 100.0, "Churned"), (9999.99, 2500.0, "Silver", "Ignore")),
        ((10_000.0, 80.0, "Churned"), (8000.0, 2000.0, "Silver", "Win_Back")),
        ((20_000.0, -1.0, "Active"), (-200.0, -50.0, "Gold", "Upsell")),
        ((50_000.0, None, "Active"), (None, None, "Platinum", "Upsell")),
    ],
)
def test_value_tier_and_action(spark, customer, expected):
    input_df = small_table(
        spark, [customer], "total_revenue double, churn_score double, segment string"
    )
    assert with_risk(input_df).drop(*input_df.columns).first() == expected


@pytest.mark.parametrize(
    ("customer", "expected"),
    [
        (
            (624, 6, 22_974.05, 9),
            (91.63, 25.0, 0.0, 40.0, 48.9, "At Risk", 11_234.31, 2808.58),
        ),
        (
            (403, 4, 23_694.91, 9),
            (59.18, 50.0, 0.0, 40.0, 42.17, "At Risk", 9992.14, 2498.04),
        ),
        (
            (900, 1, 100.0, 0),
            (100.0, 87.5, 99.28, 100.0, 96.73, "Churned", 96.73, 24.18),
        ),
    ],
)
def test_computes_revenue_at_risk_from_features_and_bounds(spark, customer, expected):
    bounds = {
        "p95_recency": 681,
        "p95_frequency": 8,
        "p95_revenue": 13_924.351,
        "p95_events": 15,
    }
    schema = (
        "recency_days long, frequency long, total_revenue double, total_events long"
    )
    input_df = small_table(spark, [customer], schema)
    scored_df = with_scores(
        input_df, {name: round(bound * 10_000) for name, bound in bounds.items()}
    )
    assert (
        with_risk(scored_df).drop(*input_df.columns).first()[: len(expected)]
        == expected
    )


def test_zero_bound_marks_all_users_active_and_ranks_by_id(spark, tmp_path):
    user_ids = [f"u{index:02}" for index in range(30)]
    data_dir = write_inputs(
        tmp_path,
        users_raw=list(map(user, user_ids)),
        orders_raw=[
            order(user_id, user_id, f"2025-01-{day + 1:02}")
            for day, user_id in enumerate(user_ids)
        ],
        events_raw=[event("1", "u00", "2025-01-01")],
    )
    risks_df = jobs.revenue_at_risk(spark, data_dir, tmp_path / "out")
    assert sorted(
        risks_df.select("user_id", "churn_score", "global_priority_rank").collect()
    ) == [(user_id, None, rank) for rank, user_id in enumerate(user_ids, start=1)]
    assert Store(spark, tmp_path / "out").read("revenue_at_risk").count() == 30
    assert jobs.revenue_loss_summary(spark, data_dir).collect() == [
        ("Active", 30, 300.0, None, None, None, 10.0)
    ]


def test_no_users_are_scored_when_no_orders_are_completed(spark, tmp_path):
    orders = [order("1", "a", "2025-01-01", status="cancelled")]
    data_dir = write_inputs(tmp_path, users_raw=[user("a")], orders_raw=orders)
    assert jobs.score_stats(spark, data_dir).collect() == [
        (None, 0, None, None, None, None, 10.0)
    ]


def test_top_n_ranking_matches_global_ranking(spark, sample_dir):
    warehouse = Warehouse.open(spark, sample_dir)
    top_risks_df = warehouse.leading_risks(needs_contact(), 10)
    all_ranked_rows = warehouse.ranked_risks.orderBy("global_priority_rank").collect()
    assert top_risks_df.where(needs_contact()).count() >= 10
    assert (
        top_risks_df.orderBy("global_priority_rank").collect()
        == all_ranked_rows[: top_risks_df.count()]
        != all_ranked_rows
    )
