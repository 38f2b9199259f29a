"""Boundary tests for query log reports, with manually calculated expected results."""

from datetime import date, timedelta

import pytest

from holdfast.monitoring import jobs
from tests.compare import assert_same_rows
from tests.inputs import parse_timestamp, make_query_row, write_inputs

pytestmark = pytest.mark.side_by_side

START = parse_timestamp("2025-06-01")


def offset_from_start(**offset: float):
    return START + timedelta(**offset)


def run(job, spark, folder, queries: list[dict]) -> list:
    """Assign query IDs, duplicate the first two log rows, and collect the job's output."""
    log = [
        make_query_row(query_id, **values) for query_id, values in enumerate(queries)
    ]
    return job(spark, write_inputs(folder, query_log=log + log[:2])).collect()


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ([5] * 24 + [5], (5.0, 0.0, None, False)),
        ([5] * 24 + [6], (5.0, 0.0, None, True)),
        # Squared deviations from the mean (10) sum to 92, so the sample stddev is exactly 2.
        ([16, 4, 13, 7, 11, 9] + [10] * 18 + [16], (10.0, 2.0, 3.0, True)),
        ([16, 4, 13, 7, 11, 9] + [10] * 18 + [5], (10.0, 2.0, -2.5, False)),
    ],
)
def test_volume_anomaly_requires_at_least_three_stddevs(
    spark, tmp_path, counts, expected
):
    log = [
        {"started_at": offset_from_start(hours=hour)}
        for hour, n in enumerate(counts)
        for _ in range(n)
    ]
    rows = run(jobs.volume_anomalies, spark, tmp_path, log)
    assert rows == [(offset_from_start(hours=24), counts[-1], *expected)]


def test_latency_anomaly_requires_more_than_three_median_absolute_deviations(
    spark, tmp_path
):
    latencies = [0.7, 0.9, 1.0, 1.0, 1.0, 1.1, 1.31]
    log = [
        {"started_at": offset_from_start(hours=n), "latency_ms": ms}
        for n, ms in enumerate(latencies)
    ]
    rows = run(jobs.latency_anomalies, spark, tmp_path, log)
    assert_same_rows(
        [row[1:] for row in rows], [(ms, 1.0, 0.1, ms > 1.3) for ms in latencies]
    )


def test_error_episode_spans_midnight_but_ends_at_empty_or_healthy_hour(
    spark, tmp_path
):
    successes = {23: 9, 24: 0, 26: 0, 27: 10, 28: 0}
    log = [
        {"started_at": offset_from_start(hours=hour), "error_code": ""}
        for hour in successes
    ]
    log += [
        {"started_at": offset_from_start(hours=hour)}
        for hour, n in successes.items()
        for _ in range(n)
    ]
    assert sorted(run(jobs.error_episodes, spark, tmp_path, log)) == [
        ("shop", offset_from_start(hours=23), offset_from_start(hours=25), 11, 2, 1),
        ("shop", offset_from_start(hours=26), offset_from_start(hours=27), 1, 1, 1),
        ("shop", offset_from_start(hours=28), offset_from_start(hours=29), 1, 1, 1),
    ]


def test_back_to_back_queries_are_not_concurrent(spark, tmp_path):
    intervals = [(0, 30), (30, 30), (50, 130), (70, 1), (90, 1)]
    log = [
        {"started_at": offset_from_start(minutes=m), "latency_ms": duration * 60_000.0}
        for m, duration in intervals
    ]
    assert sorted(run(jobs.peak_concurrency, spark, tmp_path, log)) == [
        ("shop", START, 3, 2, offset_from_start(minutes=50), 70 * 60_000),
        (
            "shop",
            offset_from_start(hours=1),
            3,
            2,
            offset_from_start(minutes=70),
            62 * 60_000,
        ),
        (
            "shop",
            offset_from_start(hours=2),
            1,
            1,
            offset_from_start(hours=2),
            60 * 60_000,
        ),
    ]


def test_burst_requires_ten_queries_at_most_one_second_apart(spark, tmp_path):
    seconds = [*range(3595, 3605), *[3605.001] * 9]
    log = [{"started_at": offset_from_start(seconds=second)} for second in seconds]
    assert run(
        jobs.repeated_statement_bursts,
        spark,
        tmp_path,
        [q | {"connection_id": 1} for q in log],
    ) == [
        (
            1,
            "f",
            offset_from_start(seconds=3595),
            offset_from_start(seconds=3604),
            10,
            10.0,
        )
    ]


def test_exactly_doubled_median_latency_is_a_regression(spark, tmp_path):
    latencies = {0: [1.0, 1.01] * 5, 1: [2.01] * 5, 7: [2.01] * 5}
    log = [
        {"started_at": offset_from_start(days=day), "latency_ms": ms}
        for day in latencies
        for ms in latencies[day]
    ]
    rows = run(jobs.latency_regressions, spark, tmp_path, log)
    assert rows == [("f", 10, 10, 1.005, 2.01, 2.0, True)]


def test_query_mix_flags_new_fingerprints_and_threefold_changes(spark, tmp_path):
    daily_counts = {
        0: {"up": 10, "down": 30, "gone": 10},
        2: {"up": 30, "down": 10, "fresh": 10},
    }
    log = [
        {"started_at": offset_from_start(days=day), "fingerprint": fingerprint}
        for day, counts in daily_counts.items()
        for fingerprint, count in counts.items()
        for _ in range(count)
    ]
    assert sorted(run(jobs.query_mix_anomalies, spark, tmp_path, log)) == [
        (date(2025, 6, 3), "down", 10, 30.0, "drop"),
        (date(2025, 6, 3), "fresh", 10, 0.0, "new"),
        (date(2025, 6, 3), "gone", 0, 10.0, "drop"),
        (date(2025, 6, 3), "up", 30, 10.0, "surge"),
    ]


def test_blocking_chains_are_classified_as_resolved_missing_or_cycle(spark, tmp_path):
    log = [
        {"started_at": None, "blocked_by": blocker_id}
        for blocker_id in (None, 0, 1, 99, 4, 4)
    ]
    assert sorted(run(jobs.blocking_chains, spark, tmp_path, log)) == [
        (1, "resolved", 0, 1, "f", 2),
        (2, "resolved", 0, 2, "f", 2),
        (3, "missing", 99, 1, None, 1),
        (4, "cycle", None, None, None, None),
        (5, "cycle", None, None, None, None),
    ]


def test_error_budget_uses_rolling_seven_day_window(spark, tmp_path):
    queries = [
        {"started_at": START, "latency_ms": ms} for ms in [1000.01, *[1000.0] * 18]
    ]
    queries.append({"started_at": START, "latency_ms": 5000.0, "error_code": "timeout"})
    queries += [
        {"started_at": offset_from_start(days=days)}
        for days in (6, 7)
        for _ in range(20)
    ]
    assert_same_rows(
        run(jobs.error_budget, spark, tmp_path, queries),
        [
            ("shop", date(2025, 6, 1), 20, 1, 1, 2.0, -1.0),
            ("shop", date(2025, 6, 7), 20, 0, 0, 0.0, 0.0),
            ("shop", date(2025, 6, 8), 20, 0, 0, 0.0, 1.0),
        ],
    )
