"""Test retention and engagement reports on small datasets against hand-computed results."""

import math
from datetime import date

import pyarrow.parquet as pq
import pytest

from holdfast.engagement import jobs as engagement
from holdfast.engagement.accounts import find_moved_customers
from holdfast.ingest.jobs import revenue_restatements
from holdfast.retention import jobs as retention
from holdfast.retention.explanations import rfm_grades
from holdfast.retention.lift import measure_lift
from holdfast.retention.validation import measure_score_drift, threshold_tradeoffs
from holdfast.sources.schemas import CAMPAIGN_CONTACTS, ORDERS
from holdfast.sources.store import Store
from holdfast.sources.tables import small_table
from tests.compare import assert_same_rows
from tests.inputs import (
    add_input_file,
    parse_timestamp,
    make_csv_file_rows,
    event,
    order,
    user,
    write_inputs,
)

pytestmark = pytest.mark.side_by_side


def write_customer_inputs(folder, **order_days: list[str]) -> str:
    """Write users, each with one old event and a completed order worth 10 per given day in 2025."""
    return write_inputs(
        folder,
        users_raw=list(map(user, order_days)),
        events_raw=[event(user_id, user_id, "2024-01-01") for user_id in order_days],
        orders_raw=[
            order(f"{user_id}{index}", user_id, f"2025-{day}")
            for user_id, days in order_days.items()
            for index, day in enumerate(days)
        ],
    )


def test_revenue_movement_classifies_new_retained_lapsed_and_reactivated(
    spark, tmp_path
):
    data_dir = write_customer_inputs(tmp_path, a=["01-31", "02-01", "02-28", "05-01"])
    assert sorted(retention.monthly_revenue_movement(spark, data_dir).collect()) == [
        ("2025-01", "new", 1, 10.0),
        ("2025-02", "retained", 1, 20.0),
        ("2025-03", "lapsed", 1, 20.0),
        ("2025-05", "reactivated", 1, 10.0),
    ]


def test_reorder_survival_counts_censored_buyers_while_observed(spark, tmp_path):
    data_dir = write_customer_inputs(
        tmp_path,
        a=["01-01", "01-01", "01-03"],
        b=["01-05", "01-10"],
        c=["01-07"],
        d=["01-01"],
    )
    assert_same_rows(
        retention.reorder_survival(spark, data_dir).collect(),
        [(None, 2, 4, 1, 3 / 4), (None, 5, 2, 1, 3 / 8)],
    )


def test_customer_is_not_overdue_at_exactly_twice_typical_order_gap(spark, tmp_path):
    data_dir = write_customer_inputs(
        tmp_path,
        due=["01-02", "01-03", "01-07"],
        over=["01-01", "01-02", "01-06"],
        last=["01-12"],
    )
    overdue_df = retention.overdue_customers(spark, data_dir).drop("segment")
    assert overdue_df.collect() == [("over", 3, 6, 2.5, 2.4, date(2025, 1, 9), 30.0)]


def test_tied_values_get_same_rfm_grade(spark):
    buyers_df = small_table(
        spark,
        [
            ("a", 9, 1, 1),
            ("b", 9, 1, 1.01),
            ("c", 9, 1, 1.02),
            ("d", 5, 1, 9),
            ("e", 0, 1, 9),
        ],
        "user_id string, recency_days bigint, frequency bigint, total_revenue double",
    )
    codes = dict(rfm_grades(buyers_df).select("user_id", "rfm_code").collect())
    assert codes == {"a": "111", "b": "112", "c": "113", "d": "414", "e": "514"}


def test_score_history_retains_older_snapshots_without_duplicates(spark, tmp_path):
    data_dir = write_customer_inputs(
        tmp_path, a=["01-05", "01-20"], b=["01-10", "02-10", "03-01"]
    )
    first_run = retention.churn_score_history(
        spark, data_dir, tmp_path / "out"
    ).collect()
    assert {row.as_of_date for row in first_run} == {
        date(2025, 1, 31),
        date(2025, 2, 28),
    }

    add_input_file(data_dir, "orders_raw", [order("much later", "a", "2026-02-01")])
    second_run = retention.churn_score_history(
        spark, data_dir, tmp_path / "out"
    ).collect()
    stored_rows = Store(spark, tmp_path / "out").read("churn_score_history").collect()
    assert (len(second_run), len(stored_rows)) == (2 * 12, 2 * 13)
    assert set(stored_rows) == {*first_run, *second_run}


def test_tradeoffs_cover_every_threshold_and_never_flag_negative_scores(spark):
    outcomes = [(-1.0, True), (0.0, False), (39.99, True), (40.0, True), (None, True)]
    tradeoffs_df = threshold_tradeoffs(
        small_table(spark, outcomes, "churn_score double, lapsed boolean")
    )
    assert_same_rows(
        tradeoffs_df.collect(),
        [
            (0, 3, 2, 2 / 3, 2 / 3, 1.0, 8 / 9),
            *[(score, 2, 2, 1.0, 2 / 3, 0.0, 4 / 3) for score in range(5, 40, 5)],
            (40, 1, 1, 1.0, 1 / 3, 0.0, 4 / 3),
            *[(score, 0, 0, None, 0.0, 0.0, None) for score in range(45, 100, 5)],
        ],
    )


def test_score_drift_detects_band_shifts_between_consecutive_months(spark):
    score_by_month = {
        date(2025, 1, 31): 5.0,
        date(2025, 2, 28): 9.9,
        date(2025, 3, 31): 10.0,
    }
    scores = [*score_by_month.items(), (date(2025, 5, 31), 99.0)] * 5
    assert_same_rows(
        measure_score_drift(
            small_table(spark, scores, "as_of_date date, churn_score double")
        ).collect(),
        [
            (date(2025, 2, 28), 5, 0.0, False),
            (date(2025, 3, 31), 5, math.log(11), True),
        ],
    )


def test_lift_uses_30_day_attribution_window_from_first_contact(spark):
    contacts = [
        (1, "bought", " retain", parse_timestamp("2025-07-01"), False),
        (2, "too late", "Retain", parse_timestamp("2025-07-01"), False),
        (3, "held out", "Retain", parse_timestamp("2025-07-01"), True),
        (4, "held out", "Win_Back", parse_timestamp("2025-07-02"), False),
        (5, "still open", "Retain", parse_timestamp("2025-07-20"), False),
    ]
    orders = [
        ("bought", "completed", parse_timestamp("2025-07-31"), 60.0),
        ("bought", "returned", parse_timestamp("2025-07-05"), 9.0),
        ("too late", "completed", parse_timestamp("2025-07-31 00:00:01"), 9.0),
        ("held out", "completed", parse_timestamp("2025-07-01"), 9.0),
    ]
    risks = list({(contact[1], 100.0) for contact in contacts})
    orders_schema = (
        "user_id string, status string, created_at timestamp_ntz, net_amount double"
    )
    lift_df = measure_lift(
        small_table(spark, contacts * 2, CAMPAIGN_CONTACTS.schema.toDDL()),
        small_table(spark, risks, "user_id string, revenue_at_risk double"),
        small_table(spark, orders, orders_schema),
    )
    z_score = 0.5 / math.sqrt(2 / 9 * 1.5)
    margin = 1.96 * math.sqrt(1200 * 1.5) / 100
    assert_same_rows(
        lift_df.collect(), [("Retain", 2, 0.5, 30.0, 1, 0.0, 0.0, z_score, 0.3, margin)]
    )


def test_order_correction_restates_revenue_across_months(spark, tmp_path):
    data_dir = write_customer_inputs(tmp_path, a=["01-05", "01-20"])
    incoming_orders = [
        order("a0", "a", "2025-02-01", 7.0),
        order("new", "a", "2025-02-02", 5.0),
    ]
    add_input_file(
        data_dir, "orders_csv", make_csv_file_rows("a.csv", ORDERS, incoming_orders)
    )
    assert sorted(revenue_restatements(spark, data_dir).collect()) == [
        ("2025-01", 20.0, 0.0, -10.0, 10.0),
        ("2025-02", 0.0, 5.0, 7.0, 12.0),
    ]


def test_lapse_is_attributed_only_to_last_order_before_cutoff(spark, tmp_path):
    data_dir = write_customer_inputs(
        tmp_path, loyal=["01-10", "12-31"], gone=["01-10"], let_down=["01-10"]
    )
    returns = [("1", "let_down", "2025-02-01"), ("2", "gone", "2025-01-01")]
    add_input_file(
        data_dir, "orders_raw", [order(*row, status="returned") for row in returns]
    )
    by_status_df = retention.lapse_by_last_order(spark, data_dir).where(
        "trait = 'status'"
    )
    assert_same_rows(
        by_status_df.drop("trait").collect(),
        [("completed", 2, 1, 0.5, 0.75), ("returned", 1, 1, 1.0, 1.5)],
    )


def test_worklists_are_partitioned_by_country_and_action(spark, awkward_dir, tmp_path):
    worklist_rows = retention.country_worklists(spark, awkward_dir, tmp_path).collect()
    users_by_partition = {}
    for partition_dir in tmp_path.glob(
        "country_worklists/*/team=*/recommended_action=*"
    ):
        rows = pq.read_table(partition_dir).to_pylist()
        (country,) = {row["country"] for row in rows}
        users_by_partition[country, partition_dir.name.partition("=")[2]] = {
            row["user_id"] for row in rows
        }
    assert users_by_partition == {
        row[:2]: {r.user_id for r in worklist_rows if r[:2] == row[:2]}
        for row in worklist_rows
    }


def test_session_funnel_requires_view_cart_and_purchase_in_order(spark, tmp_path):
    event_types = {"v": "page_view", "c": "add_to_cart", "p": "purchase"}
    expected_depths = {"cp": 0, "cvp": 1, "vpc": 2, "cvpc": 2, "cvcpc": 3, "vcp": 3}
    events = [
        event(
            f"{path}{n}",
            None,
            f"2025-01-0{n}",
            event_types[step],
            session_id=path,
            platform=path,
        )
        for path in expected_depths
        for n, step in enumerate(path, start=1)
    ]
    rows = engagement.session_funnel(
        spark, write_inputs(tmp_path, events_raw=events)
    ).collect()
    assert {row.platform: sum(row[3:6]) for row in rows} == expected_depths


def test_account_linking_is_transitive_and_ignores_unknown_users_and_blank_keys(
    spark, tmp_path
):
    # Synthetic email addresses.
    emails = {
        "a": "x@example.com",
        "b": " X@Example.com ",
        "c": None,
        "d": "",
        "e": None,
    }
    user_sessions = [
        ("b", "1"),
        ("c", "1"),
        ("c", "2"),
        ("?", "2"),
        ("?", "3"),
        ("d", "3"),
    ]
    user_sessions += [("d", ""), ("e", "")]
    data_dir = write_inputs(
        tmp_path,
        users_raw=[user(user_id, email=email) for user_id, email in emails.items()],
        events_raw=[
            event(user_id + session_id, user_id, None, session_id=session_id)
            for user_id, session_id in user_sessions
        ],
    )
    assert sorted(engagement.linked_accounts(spark, data_dir).collect()) == [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("d", "d", 1),
        ("e", "e", 1),
    ]


def test_moved_customer_requires_healthy_linked_account(spark):
    groups_df = small_table(
        spark,
        [("a", "a", 2), ("b", "a", 2), ("c", "c", 2), ("d", "c", 2), ("e", "e", 1)],
        "user_id string, group_id string, group_size long",
    )
    churned_rows = [(user_id, "Churned", 500, 9.0) for user_id in "ace"]
    risks_df = small_table(
        spark,
        [*churned_rows, ("b", "Active", 3, 1.0), ("d", "High Risk", 300, 1.0)],
        "user_id string, segment string, recency_days long, revenue_at_risk double",
    )
    assert find_moved_customers(groups_df, risks_df).collect() == [
        ("a", "Churned", 500, 9.0, "b", "Active", 3, 2)
    ]
