"""Test that results are unchanged when Spark recomputes completed stages, as after executor loss."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from holdfast.catalog import JOBS
from tests.compare import assert_matches_definition


@contextmanager
def losing_shuffle_outputs(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by unregistering all shuffle outputs whenever a new job starts."""
    context = spark.sparkContext._jsc.sc()
    scheduler = context.dagScheduler()
    tracker = context.env().mapOutputTracker()
    executor_id = context.env().executorId()
    stop_event = threading.Event()

    def drop_outputs_on_new_jobs() -> None:
        jobs_seen = scheduler.numTotalJobs()
        while not stop_event.wait(0.05):
            if jobs_seen < (jobs_seen := scheduler.numTotalJobs()):
                tracker.removeOutputsOnExecutor(executor_id)

    fault_injector = threading.Thread(target=drop_outputs_on_new_jobs)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


@pytest.mark.parametrize(
    "name",
    [
        "revenue_at_risk",
        "bottleneck_share",
        "upsert_orders",
        "stream_slow_query_alerts",
    ],
)
def test_results_are_correct_after_shuffle_output_loss(spark, awkward_dir, name):
    # Use more tasks than cores so that some start only after their shuffle input has been lost.
    session = spark.newSession()
    session.conf.set(
        "spark.sql.shuffle.partitions", 2 * spark.sparkContext.defaultParallelism
    )
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with losing_shuffle_outputs(session):
        assert_matches_definition(JOBS[name](session, awkward_dir), name, awkward_dir)
