"""Jobs run from the command line and recover from lost shuffle outputs."""

import pytest

from holdfast.llm import jobs
from holdfast.llm.__main__ import main
from tests.llm.corpora import assert_matches_definition
from tests.test_lost_work import losing_shuffle_outputs


def test_job_runs_from_command_line(spark, sample_dir, tmp_path):
    main(["balanced_shards", sample_dir, str(tmp_path / "result")])
    assert_matches_definition(
        spark.read.parquet(str(tmp_path / "result")), "shard_slots", sample_dir
    )


@pytest.mark.parametrize(
    "job", [jobs.substring_dedup, jobs.warc_round_trip, jobs.balanced_shards]
)
def test_job_recovers_from_lost_shuffle_outputs(spark, sample_dir, job):
    # Use more tasks than cores so that some start only after their shuffle input is lost.
    session = spark.newSession()
    session.conf.set(
        "spark.sql.shuffle.partitions", 2 * spark.sparkContext.defaultParallelism
    )
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with losing_shuffle_outputs(session):
        actual = job(session, sample_dir).collect()
    assert sorted(actual) == sorted(job(spark, sample_dir).collect())
