"""Test that broadcasts stay small in memory regardless of file size, as the driver builds them."""

import math
import re

import pytest
from pyspark.sql.functions import col, expr, lit

from holdfast.llm import jaccard_join
from holdfast.llm.tables import with_join_hint, stage
from holdfast.operators.joins import SALT, Salting, fits_broadcast, lookup_join
from holdfast.sources.scratch import materialize
from tests.llm.corpora import create_documents_df, apply_random_edits, words


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1m")
    return session


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("count", "fits"), [(10, True), (12_000, True), (150_000, False)]
)
def test_id_lookup_is_broadcast_based_on_in_memory_size(session, count, fits):
    ids_df = materialize(session.range(count))
    fact_df = session.range(500_000)
    for joined_df in (
        fact_df.join(with_join_hint(ids_df), "id"),
        lookup_join(fact_df, ids_df, ["id"]),
    ):
        assert ("BroadcastExchange" in get_physical_plan(joined_df)) == fits
        assert joined_df.count() == count


@pytest.mark.parametrize(
    "value",
    ["repeat('a', 2000)", "array_repeat(1L, 250)", "struct(repeat('a', 2000) AS text)"],
)
def test_large_compressible_values_exceed_broadcast_limit(session, value):
    assert not fits_broadcast(
        materialize(session.range(12_000).withColumn("value", expr(value)))
    )


def test_replicated_side_of_salted_join_is_not_broadcast(session):
    small_df = materialize(session.range(100).select(lit(0).cast("long").alias("key")))
    skewed_df = session.range(500_000).select((col("id") % 2).alias("key"), "id")
    salting = Salting.measure(skewed_df, ["key"])
    assert salting.salts > 1
    joined_df = salting.scatter(skewed_df).join(
        salting.replicate(small_df), ["key", SALT]
    )
    assert "BroadcastExchange" not in get_physical_plan(joined_df)


def test_similarity_join_does_not_broadcast_exploded_rows(session, monkeypatch):
    plans = []

    def record_plan_and_stage(df):
        plans.append(get_physical_plan(df))
        return stage(df)

    monkeypatch.setattr(jaccard_join, "stage", record_plan_and_stage)
    near_duplicates = [
        " ".join(apply_random_edits(words(200, "crowd"), 1, n)) for n in range(60)
    ]
    pairs_df, _ = jaccard_join.find_similar_pairs(
        create_documents_df(session, near_duplicates), 3, 0.9
    )
    assert record_plan_and_stage(pairs_df).count() == math.comb(
        len(set(near_duplicates)), 2
    )
    exploded_broadcast_pattern = (
        r"BroadcastExchange.*\n(.*- (Project|Filter) .*\n)*.*- Generate "
    )
    assert not re.search(exploded_broadcast_pattern, "\n".join(plans))
