"""Test that approximate and randomised jobs match exact results within their error bounds."""

from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

from holdfast.catalog import JOBS
from holdfast.engagement.active_users import estimate_periods
from holdfast.monitoring.sketches import roll_up_latency
from holdfast.retention.campaigns import assign_holdout
from holdfast.sources.store import Store
from holdfast.sources.tables import small_table
from holdfast.warehouse.rules import FACTORS
from tests.compare import assert_near_rank, assert_same_rows, fetch_sql_rows

pytestmark = pytest.mark.side_by_side
parametrize_datasets = pytest.mark.parametrize("tables", ["large_sample", "awkward"])


def round_to_cent(value: Decimal) -> Decimal:
    return value.quantize(Decimal("0.01"), ROUND_HALF_UP)


@parametrize_datasets
def test_churn_scores_are_exact_given_approximate_p95_bounds(spark, folders, tables):
    data_dir = folders[tables]
    rows = JOBS["approx_churn_scores"](spark, data_dir).collect()
    select_clause = (
        "SELECT user_id, recency_days, frequency, total_revenue, total_events"
    )
    assert_same_rows(
        [row[:5] for row in rows],
        fetch_sql_rows(data_dir, select_clause + " FROM ${churn_scores}"),
    )
    for factor in FACTORS:
        (bound,) = {row[factor.bound] for row in rows}
        assert_near_rank(
            bound, sorted(row[factor.feature] for row in rows), 0.95, 0.001
        )
    for row in rows:
        weighted_sum = 0
        for factor in FACTORS:
            value, bound = (
                Decimal(str(row[name])) for name in (factor.feature, factor.bound)
            )
            scaled_value = min(Decimal(100), 100 * value / bound)
            sub_score = round_to_cent(
                scaled_value if factor.more_is_riskier else 100 - scaled_value
            )
            weighted_sum += sub_score * factor.weight_percent
        assert row.churn_score == float(round_to_cent(weighted_sum / 100))


@parametrize_datasets
def test_distinct_user_and_session_counts_are_within_tolerance_per_period(
    spark, folders, tables
):
    data_dir = folders[tables]
    exact_rows = fetch_sql_rows(
        data_dir,
        """
        SELECT period, platform, count(DISTINCT user_id), count(DISTINCT session_id)
        FROM (
            SELECT *, unnest([day, day[:7], 'all']) AS period
            FROM (SELECT *, event_ts::DATE::VARCHAR AS day FROM events_raw) WHERE day IS NOT NULL
        )
        GROUP BY ALL
        """,
    )
    rows = JOBS["approx_active_users"](spark, data_dir).collect()
    estimates = {row[1:3]: row[3:] for row in rows}
    assert estimates == {
        row[:2]: pytest.approx(row[2:], rel=0.04) for row in exact_rows
    }


@parametrize_datasets
def test_rollup_percentiles_are_within_one_percent_rank_error(spark, folders, tables):
    data_dir = folders[tables]
    exact_rows = fetch_sql_rows(
        data_dir,
        """
        SELECT period_type, period_start, db_name, list(latency_ms ORDER BY latency_ms)
        FROM (
            SELECT
                *,
                unnest(['hour', 'day', 'all']) AS period_type,
                unnest([hour_start, hour_start::DATE::TIMESTAMP, NULL]) AS period_start
            FROM ${logged_queries} WHERE started_at IS NOT NULL AND latency_ms IS NOT NULL
        )
        GROUP BY ALL
        """,
    )
    rows_by_key = {
        row[:3]: row for row in JOBS["approx_latency_rollup"](spark, data_dir).collect()
    }
    assert len(rows_by_key) == len(exact_rows)
    for *group_key, latencies in exact_rows:
        row = rows_by_key[tuple(group_key)]
        assert (row.measured_count, row.max_latency_ms) == (
            len(latencies),
            latencies[-1],
        )
        for percentile in (50, 95, 99):
            assert_near_rank(
                row[f"p{percentile}_latency_ms"], latencies, percentile / 100, 0.01
            )


@parametrize_datasets
def test_heavy_hitters_include_frequent_fingerprints_and_exclude_rare_ones(
    spark, folders, tables
):
    data_dir = folders[tables]
    log_rows = fetch_sql_rows(
        data_dir, "SELECT started_at::DATE, fingerprint FROM query_log"
    )
    counts = Counter(pair for pair in log_rows if None not in pair)
    daily_totals = Counter(day for day, _ in counts.elements())
    rows = JOBS["approx_heavy_fingerprints"](spark, data_dir).collect()

    def get_heavy_hitters(min_share: float) -> set:
        return {
            pair
            for pair, count in counts.items()
            if count >= min_share * daily_totals[pair[0]]
        }

    assert (
        get_heavy_hitters(0.01) <= {row[:2] for row in rows} <= get_heavy_hitters(0.005)
    )
    for day, fingerprint, estimate, total in rows:
        assert (
            total == daily_totals[day]
            and abs(estimate - counts[day, fingerprint]) <= 0.005 * total
        )


def test_holdout_is_balanced_deterministic_and_ten_percent_per_stratum(spark, strained):
    tier_sizes = {"Gold": 4009, "Silver": 10, "Bronze": 9}
    rows = [
        (f"{tier}{n:04}", "Retain", tier)
        for tier, size in tier_sizes.items()
        for n in range(size)
    ]
    schema = "user_id string, recommended_action string, revenue_tier string"

    def collect_holdout(session, users, **kwargs) -> set:
        assignments_df = assign_holdout(small_table(session, users, schema), **kwargs)
        assert assignments_df.count() == len(rows)
        return {
            (row.revenue_tier, row.user_id)
            for row in assignments_df.where("is_holdout").collect()
        }

    holdout = collect_holdout(spark, [*rows, ("lost cause", "Ignore", "Bronze")])
    assert Counter(tier for tier, _ in holdout) == {"Gold": 400, "Silver": 1}
    assert 160 < sum(user_id < "Gold2005" for _, user_id in holdout) < 240
    assert (
        holdout
        == collect_holdout(strained, rows[::-1])
        != collect_holdout(spark, rows, campaign="another")
    )


@parametrize_datasets
def test_holdout_assignment_covers_all_targeted_customers(spark, folders, tables):
    customers = fetch_sql_rows(
        folders[tables],
        """
        SELECT user_id, recommended_action, revenue_tier, global_priority_rank
        FROM ${revenue_at_risk} WHERE recommended_action <> 'Ignore'
        """,
    )
    assignments_df = JOBS["campaign_holdout"](spark, folders[tables]).drop("is_holdout")
    assert_same_rows(assignments_df.collect(), customers)


@pytest.mark.parametrize(
    ("name", "table", "combine"),
    [
        ("approx_active_users", "active_user_sketches", estimate_periods),
        ("approx_latency_rollup", "latency_sketches", roll_up_latency),
    ],
)
def test_results_can_be_recomputed_from_stored_sketches(
    spark, awkward_dir, tmp_path, name, table, combine
):
    result_df = JOBS[name](spark, awkward_dir, tmp_path)
    non_percentile_cols = [
        column for column in result_df.columns if not column.startswith(("p5", "p9"))
    ]
    recomputed_df = combine(Store(spark, tmp_path).read(table))
    assert_same_rows(
        recomputed_df.select(non_percentile_cols).collect(),
        result_df.select(non_percentile_cols).collect(),
    )
