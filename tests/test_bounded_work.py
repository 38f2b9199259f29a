"""Test that the cost of a small incremental load is roughly independent of history size."""

from collections.abc import Callable
from datetime import timedelta
from hashlib import sha256
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from holdfast.catalog import JOBS
from holdfast.session import run_concurrently
from holdfast.sources.schemas import EVENTS, ORDERS, USERS
from tests.compare import assert_matches_definition
from tests.inputs import (
    add_input_file,
    parse_timestamp,
    make_csv_file_rows,
    event,
    order,
    make_query_row,
    user,
    write_inputs,
)


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of input records read by its stages."""
    context = spark.sparkContext._jsc.sc()

    def run_marker_stage() -> int:
        spark.sparkContext.setJobGroup(job_group := uuid4().hex, "marker")
        spark.range(1).collect()
        context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        return tracker.getJobInfo(tracker.getJobIdsForGroup(job_group)[0]).stageIds[0]

    start_stage_id = run_marker_stage()
    action()
    stage_ids = range(start_stage_id + 1, run_marker_stage())
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def generate_history_tables(size: int) -> dict[str, list[dict]]:
    """Generate synthetic history with one new user, order, event and query every ten minutes."""
    tables = {
        name: [] for name in ("users_raw", "orders_raw", "events_raw", "query_log")
    }
    for n in range(size):
        ts = parse_timestamp("2024-01-01") + timedelta(minutes=10 * n)
        key = sha256(b"%d" % n).hexdigest()
        session_id = key if n % 2 else None
        tables["users_raw"].append(user(key))
        tables["orders_raw"].append(order(key, key, str(ts - timedelta(minutes=1))))
        tables["events_raw"].append(
            event(key, key, str(ts), "add_to_cart", session_id=session_id)
        )
        tables["query_log"].append(make_query_row(n, ts, fingerprint=key))
    return tables


def append_incremental_rows(data_dir: str, latest_date: str = "2025-01-01") -> None:
    events = [
        event("5a", "5", "1970-01-01", "add_to_cart"),
        event("5b", "5", latest_date),
    ]
    add_input_file(
        data_dir, "users_csv", make_csv_file_rows("z.csv", USERS, [user("5")])
    )
    add_input_file(
        data_dir,
        "orders_csv",
        make_csv_file_rows("z.csv", ORDERS, [order("5", "5", latest_date)]),
    )
    add_input_file(data_dir, "events_csv", make_csv_file_rows("z.csv", EVENTS, events))


@pytest.mark.parametrize(
    "name",
    [
        "stream_order_revenue",
        "stream_at_risk_returns",
        "stream_event_activity",
        "stream_sessions",
        "stream_abandoned_carts",
        "stream_slow_query_alerts",
    ],
)
def test_micro_batch_reads_stay_bounded_when_history_grows_tenfold(
    spark, tmp_path, name
):
    def prepare_stream(size: int) -> str:
        tables = generate_history_tables(size)
        landing_rows = make_csv_file_rows("a.csv", EVENTS, tables["events_raw"])
        data_dir = write_inputs(tmp_path / str(size), **tables, events_csv=landing_rows)
        JOBS[name](spark, data_dir, f"{data_dir}/out")
        append_incremental_rows(data_dir)
        timestamps = ("1970-01-01", "2025-01-01")
        add_input_file(
            data_dir,
            "events_raw",
            [event(ts, "5", ts, "add_to_cart") for ts in timestamps],
        )
        add_input_file(
            data_dir,
            "query_log",
            [
                make_query_row(-n, parse_timestamp(ts))
                for n, ts in enumerate(timestamps, 1)
            ],
        )
        return data_dir

    def measure_batch_reads(data_dir: str) -> int:
        return count_rows_read(
            spark, lambda: JOBS[name](spark, data_dir, f"{data_dir}/out")
        )

    small_dir, large_dir = run_concurrently(
        spark, lambda: prepare_stream(1500), lambda: prepare_stream(15_000)
    )
    assert measure_batch_reads(large_dir) < 2 * measure_batch_reads(small_dir)
    assert_matches_definition(
        JOBS[name](spark, large_dir, f"{large_dir}/out"), name, large_dir
    )


@pytest.mark.parametrize("latest", ["2024-01-02", "2025-01-01"])
def test_incremental_refresh_reads_fewer_rows_than_full_rebuild(
    spark, tmp_path, latest
):
    name = "user_features_incremental"
    data_dir = write_inputs(tmp_path, **generate_history_tables(15_000))
    JOBS[name](spark, data_dir, tmp_path / "out")
    append_incremental_rows(data_dir, latest)
    refresh_reads = count_rows_read(
        spark, lambda: JOBS[name](spark, data_dir, tmp_path / "out")
    )
    assert refresh_reads < count_rows_read(
        spark, lambda: JOBS["user_features"](spark, data_dir)
    )

    # Expect one scan of the event keys, plus one of the features if the snapshot date changed.
    assert refresh_reads < 15_000 * (2 + (latest == "2025-01-01"))
    assert_matches_definition(
        JOBS[name](spark, data_dir, tmp_path / "out"), name, data_dir
    )
