"""Test anomaly detection and root cause analysis on incidents injected into a stable synthetic log."""

import math
import random
from datetime import timedelta

import pytest

from holdfast.catalog import JOBS
from tests.inputs import parse_timestamp, make_query_row, write_inputs

START = parse_timestamp("2025-06-02")
ONE_STRAGGLER = 10
SURGE = 40
SLOW = 70
FAILING = 100
LOCKED = 130
SILENT = 160


@pytest.fixture(scope="module")
def log_dir(tmp_path_factory) -> str:
    rng = random.Random(5)
    rows = [
        make_query_row(0, START + timedelta(hours=LOCKED), fingerprint="migration"),
        make_query_row(
            1, START + timedelta(hours=ONE_STRAGGLER), 3_600_000.0, fingerprint="a"
        ),
    ]
    for hour in range(180):
        for fingerprint in "abcde":
            baseline_count = rng.randrange(18, 23)
            for _ in range(
                {(SURGE, "a"): 300, (SILENT, "e"): 0}.get(
                    (hour, fingerprint), baseline_count
                )
            ):
                is_slow = (hour, fingerprint) == (SLOW, "b")
                is_blocked = (hour, fingerprint) == (LOCKED, "d")
                row = make_query_row(
                    len(rows),
                    START + timedelta(hours=hour, seconds=rng.randrange(3600)),
                    round(
                        rng.lognormvariate(3, 0.3)
                        * (30 if is_slow or is_blocked else 1),
                        2,
                    ),
                    db_name="shop" if fingerprint in "ab" else "billing",
                    fingerprint=fingerprint,
                    table_names=[f"table_{fingerprint}"],
                    rows_scanned=rng.randrange(90, 110),
                    error_code=(
                        "timeout" if (hour, fingerprint) == (FAILING, "c") else None
                    ),
                    blocked_by=0 if is_blocked else None,
                )
                rows.append(row)
    return write_inputs(
        tmp_path_factory.mktemp("incidents"), query_log=rows + rows[::50]
    )


@pytest.fixture(scope="module")
def first_suspects(spark, log_dir) -> list:
    return (
        JOBS["incident_root_causes"](spark, log_dir).where("cause_rank = 1").collect()
    )


@pytest.mark.parametrize(
    ("hour", "incident", "causes"),
    [
        (
            SURGE,
            ("volume", "rise"),
            {"statement": "a", "table": "table_a", "database": "shop"},
        ),
        (SILENT, ("volume", "fall"), {"statement": "e", "table": "table_e"}),
        (
            SLOW,
            ("latency", "rise"),
            {"statement": "b", "table": "table_b", "database": "shop"},
        ),
        (LOCKED, ("latency", "rise"), {"statement": "d", "lock": "migration"}),
        (FAILING, ("errors", "rise"), {"statement": "c", "database": "billing"}),
    ],
)
def test_injected_root_cause_ranks_first(first_suspects, hour, incident, causes):
    top_causes = {
        row.cause_type: row
        for row in first_suspects
        if row[:2] == incident and row.incident_start == START + timedelta(hours=hour)
    }
    assert {cause_type: top_causes[cause_type].cause for cause_type in causes} == causes
    assert all(top_causes[cause_type].share_of_change > 0.7 for cause_type in causes)


def test_flagged_anomalies_match_injected_incidents(spark, log_dir):
    anomalies = (
        JOBS["learned_query_anomalies"](spark, log_dir).where("is_anomaly").collect()
    )
    assert {
        (
            row.fingerprint,
            (row.hour_start - START) // timedelta(hours=1),
            row.main_signal,
        )
        for row in anomalies
    } == {
        ("a", SURGE, "volume"),
        ("b", SLOW, "latency"),
        ("c", FAILING, "errors"),
        ("d", LOCKED, "latency"),
        ("e", SILENT, "volume"),
    }


def write_hourly_query_log(folder, hours: int, **latency_fns) -> str:
    """Write a query log from per-fingerprint functions that map an hour to its query latencies."""
    executions = [
        (h, fingerprint, ms)
        for h in range(hours)
        for fingerprint, latency_fn in latency_fns.items()
        for ms in latency_fn(h)
    ]
    rows = [
        make_query_row(
            query_id, START + timedelta(hours=hour), latency, fingerprint=fingerprint
        )
        for query_id, (hour, fingerprint, latency) in enumerate(executions)
    ]
    return write_inputs(folder, query_log=rows)


def flagged_hours(spark, data_dir: str) -> list[tuple]:
    return sorted(
        (row.fingerprint, (row.hour_start - START) // timedelta(hours=1), row.hours)
        for row in JOBS["learned_query_anomalies"](spark, data_dir)
        .where("is_anomaly")
        .collect()
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("dead_days", [3, 11])
def test_stopped_fingerprint_is_flagged_regardless_of_outage_length(
    spark, tmp_path, dead_days
):
    data_dir = write_hourly_query_log(
        tmp_path,
        72 + 24 * dead_days,
        dying=lambda hour: [5.0] * 40 * (hour < 72),
        heartbeat=lambda hour: [5.0],
        one_off=lambda hour: [5.0] * 100 * (hour == 30),
    )
    assert flagged_hours(spark, data_dir) == [("dying", 72, 24 * dead_days)]


@pytest.mark.side_by_side
def test_hourly_job_is_flagged_for_sustained_slowdown_but_not_single_outlier(
    spark, tmp_path
):
    slow_hours = {40, *range(72, 96)}
    data_dir = write_hourly_query_log(
        tmp_path, 120, job=lambda hour: [3.6e6 if hour in slow_hours else 10.0]
    )
    assert flagged_hours(spark, data_dir) == [
        ("job", hour, 1) for hour in range(72, 96)
    ]


@pytest.mark.side_by_side
def test_nightly_inactivity_is_learned_as_seasonality(spark, tmp_path):
    data_dir = write_hourly_query_log(
        tmp_path,
        240,
        office=lambda hour: [5.0] * 20 * (hour % 24 < 10),
        web=lambda _: [5.0] * 20,
    )
    assert all(hour < 48 for _, hour, _ in flagged_hours(spark, data_dir))


@pytest.mark.side_by_side
def test_incident_lists_all_ten_tied_root_causes(strained, tmp_path):
    latency_fns = dict.fromkeys(
        "abcdefghij", lambda hour: [5.0] * (50 if hour == 30 else 2 + hour % 2)
    )
    causes_df = JOBS["incident_root_causes"](
        strained, write_hourly_query_log(tmp_path, 31, **latency_fns)
    )
    statements_df = causes_df.where("cause_type = 'statement'")
    assert sorted(
        statements_df.select("cause_rank", "cause", "share_of_change").collect()
    ) == [
        (rank, fingerprint, pytest.approx(0.1))
        for rank, fingerprint in enumerate(latency_fns, start=1)
    ]


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", ["incident_root_causes", "learned_query_anomalies"])
def test_metrics_are_finite_on_edge_case_log(strained, awkward_dir, name):
    rows = JOBS[name](strained, awkward_dir).collect()
    metrics = [value for row in rows for value in row if isinstance(value, float)]
    assert metrics and all(map(math.isfinite, metrics))
