"""Tests that streaming output is independent of batching, input order, restarts and replays."""

from collections import defaultdict
from datetime import timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from holdfast.catalog import JOBS
from holdfast.sources.schemas import QUERY_LOG
from holdfast.sources.store import Store
from holdfast.streaming import jobs
from holdfast.streaming.alerts import LATE_QUERIES, OPEN_QUERIES
from holdfast.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_stream,
    stream_table,
)
from tests.compare import (
    assert_matches_definition,
    assert_near_rank,
    assert_same_rows,
    fetch_sql_rows,
)
from tests.inputs import (
    add_input_file,
    parse_timestamp,
    event,
    order,
    make_query_row,
    write_csv_files,
    write_inputs,
)

pytestmark = pytest.mark.side_by_side

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def run_with_restart(spark, job, tables, folder):
    """Run the job on a third of each table, then restart it on the rest in two micro-batches."""
    data_dir = write_inputs(
        folder, **{name: rows[::3] for name, rows in tables.items()}
    )
    job(spark, data_dir, folder / "out")
    for name, rows in tables.items():
        add_input_file(data_dir, name, rows[1::3])
        add_input_file(data_dir, name, rows[2::3])
    return job(spark, data_dir, folder / "out", ONE_FILE_PER_BATCH)


@pytest.mark.parametrize(
    "name",
    [
        "stream_query_sliding",
        "stream_slow_query_alerts",
        "stream_event_dedup",
        "stream_event_activity",
        "stream_sessions",
        "stream_abandoned_carts",
    ],
)
def test_out_of_order_stream_matches_batch_result(strained, awkward, tmp_path, name):
    result_df = run_with_restart(strained, JOBS[name], awkward, tmp_path)
    assert not result_df.isEmpty()
    assert_matches_definition(result_df, name, str(tmp_path))


def test_hourly_metrics_are_exact_with_percentiles_within_tolerance(
    spark, awkward, tmp_path
):
    metrics_df = run_with_restart(spark, jobs.stream_query_metrics, awkward, tmp_path)
    actual = sorted(metrics_df.collect())
    expected = sorted(fetch_sql_rows(str(tmp_path), "FROM ${punctual_latencies}"))
    assert_same_rows([row[:6] for row in actual], [row[:6] for row in expected])
    for row, (*_, latencies) in zip(actual, expected, strict=True):
        assert_near_rank(row.p50_latency_ms, latencies, 0.50, 0.01)
        assert_near_rank(row.p95_latency_ms, latencies, 0.95, 0.01)


@pytest.mark.parametrize(
    ("name", "feed"),
    [("stream_order_revenue", "orders"), ("stream_at_risk_returns", "events")],
)
def test_handles_csv_files_arriving_in_reverse_order(
    spark, awkward, awkward_dir, tmp_path, name, feed
):
    for table in ("users_raw", "orders_raw", "events_raw"):
        add_input_file(tmp_path, table, awkward[table])
    lines_by_file = defaultdict(list)
    for line in awkward[f"{feed}_csv"]:
        lines_by_file[line["file_name"]].append(line)
    for file_name in sorted(lines_by_file, reverse=True):
        write_csv_files(tmp_path / f"{feed}_csv", lines_by_file[file_name])
        result_df = JOBS[name](spark, str(tmp_path), tmp_path / "out")
    assert not result_df.isEmpty()
    assert_matches_definition(result_df, name, awkward_dir)


def test_late_event_merges_two_sessions(spark, tmp_path):
    initial_events = [
        event("1", "u", "2025-01-01 10:00"),
        event("2", "u", "2025-01-01 11:00"),
    ]
    data_dir = write_inputs(tmp_path, events_raw=initial_events)
    assert jobs.stream_sessions(spark, data_dir, tmp_path / "out").count() == 2
    add_input_file(
        data_dir, "events_raw", [event("3", "u", "2025-01-01 10:30"), *initial_events]
    )
    assert jobs.stream_sessions(spark, data_dir, tmp_path / "out").collect() == [
        (
            "u",
            parse_timestamp("2025-01-01 10:00"),
            parse_timestamp("2025-01-01 11:00"),
            3,
            0.0,
        )
    ]


def test_abandoned_cart_is_emitted_after_timeout_and_retracted_by_late_order(
    spark, tmp_path
):
    data_dir = write_inputs(
        tmp_path, events_raw=[event("1", "u", "2025-01-01", "add_to_cart")]
    )
    for new_order, expected_count in [
        (order("1", "other", "2025-01-02 00:00:00"), 0),
        (order("2", None, "2025-01-02 00:00:01"), 1),
        (order("3", "u", "2025-01-02 00:00:00", status="failed"), 0),
    ]:
        add_input_file(data_dir, "orders_raw", [new_order])
        assert (
            jobs.stream_abandoned_carts(spark, data_dir, tmp_path / "out").count()
            == expected_count
        )


def test_error_alerts_are_emitted_after_window_closes_and_never_updated(
    spark, tmp_path
):
    def make_failed_query(query_id: int, minutes: int) -> dict:
        return make_query_row(
            query_id,
            parse_timestamp("2025-01-01 10:00") + timedelta(minutes=minutes),
            error_code="x",
        )

    def run_alert_job() -> list[tuple]:
        alerts = jobs.stream_error_alerts(
            spark, str(tmp_path), tmp_path / "out"
        ).collect()
        return sorted((f"{row.window_start:%H:%M}", row.error_count) for row in alerts)

    add_input_file(
        tmp_path,
        "query_log",
        [make_failed_query(1, 0), make_failed_query(2, 1), make_failed_query(3, 2)],
    )
    assert run_alert_job() == []
    add_input_file(
        tmp_path,
        "query_log",
        [make_failed_query(3, 2), make_failed_query(4, 20), make_failed_query(5, 45)],
    )
    assert run_alert_job() == [("09:15", 3), ("09:30", 4)]
    add_input_file(
        tmp_path,
        "query_log",
        [make_failed_query(6, 3), make_failed_query(7, -60), make_failed_query(5, 45)],
    )
    assert run_alert_job() == [("09:15", 3), ("09:30", 4)]
    assert Store(spark, tmp_path / "out").read(LATE_QUERIES).select(
        "query_id"
    ).collect() == [(7,)]


def test_error_alert_state_retains_only_last_hour_of_backlog(spark, tmp_path):
    backlog = [
        make_query_row(n, parse_timestamp("2025-01-01") + timedelta(minutes=n))
        for n in range(5000)
    ]
    jobs.stream_error_alerts(
        spark, write_inputs(tmp_path, query_log=backlog), tmp_path / "out"
    )
    assert Store(spark, tmp_path / "out").read(OPEN_QUERIES).count() <= 70


def test_late_rows_add_update_and_retract_slow_query_alerts(spark, tmp_path):
    def ingest_and_get_alerts(*latencies: float, day: int = 1) -> list[tuple]:
        rows = [
            make_query_row(next(query_ids), parse_timestamp(f"2025-01-0{day}"), latency)
            for latency in latencies
        ]
        add_input_file(tmp_path, "query_log", rows)
        alerts_df = jobs.stream_slow_query_alerts(
            spark, str(tmp_path), tmp_path / "out"
        )
        return sorted(
            alerts_df.select(
                "latency_ms", "baseline_count", "baseline_avg_ms"
            ).collect()
        )

    query_ids = count()
    assert (
        ingest_and_get_alerts(10.0, 50.0, day=2)
        == ingest_and_get_alerts(1.0, 1.0, 1.0, 1.0)
        == []
    )
    assert ingest_and_get_alerts(1.0) == [(10.0, 5, 1.0), (50.0, 5, 1.0)]
    assert ingest_and_get_alerts(7.0) == [(50.0, 6, 2.0)]


@pytest.mark.parametrize("stop_after_commit", [False, True])
def test_replayed_batch_is_applied_exactly_once(spark, tmp_path, stop_after_commit):
    data_dir = write_inputs(tmp_path, query_log=[make_query_row(1, None)])
    source_df = stream_table(spark, data_dir, QUERY_LOG, AVAILABLE_NOW)
    store = Store(spark, tmp_path / "out")
    original_commit = store._files.create_text

    def interrupt_commit(path: str, text: str) -> None:
        if stop_after_commit:
            original_commit(path, text)
        raise InterruptedError

    def append_batch(txn, batch_df):
        txn.append("copies", batch_df)

    store._files.create_text = interrupt_commit
    with pytest.raises(StreamingQueryException):
        run_stream(store, "copies", source_df, append_batch, AVAILABLE_NOW)
    reopened = Store(spark, tmp_path / "out")
    run_stream(reopened, "copies", source_df, append_batch, AVAILABLE_NOW)
    assert reopened.read("copies").count() == 1
