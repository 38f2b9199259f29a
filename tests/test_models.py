"""Test that models outperform their baselines on held-out data without data leakage."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from holdfast.models import jobs
from holdfast.retention.history import LAPSE_HORIZON, scored_outcomes
from holdfast.warehouse.layers import Warehouse
from holdfast.warehouse.scoring import SUB_SCORES
from tests.compare import assert_same_rows, fetch_sql_rows
from tests.inputs import write_inputs

pytestmark = pytest.mark.side_by_side


def roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    n = is_positive.sum()
    return (scores.rank()[is_positive].sum() - n * (n + 1) / 2) / (
        n * (~is_positive).sum()
    )


def collect_predictions(job, spark, data_dir) -> dict:
    return {row[0]: row[-1] for row in job(spark, data_dir).collect()}


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_clusters_converge_with_inertia_no_higher_than_segments(spark, folders, tables):
    scores = Warehouse.open(spark, folders[tables]).scores.select(
        "user_id", *SUB_SCORES
    )
    users = (
        jobs.customer_clusters(spark, folders[tables])
        .join(scores, "user_id")
        .toPandas()
    )
    columns = list(SUB_SCORES)
    centroids = users.groupby("cluster_id")[columns].mean().to_numpy()
    distances = ((users[columns].to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    segment_residuals = users[columns] - users.groupby("segment")[columns].transform(
        "mean"
    )

    assert (len(users), set(users.cluster_id)) == (scores.count(), {0, 1, 2, 3})
    assert np.allclose(distances[users.index, users.cluster_id], users.squared_distance)
    assert (distances.argmin(axis=1) == users.cluster_id).mean() >= 0.99
    assert users.squared_distance.sum() <= (segment_residuals**2).to_numpy().sum()


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_learned_weights_match_newtons_method(spark, folders, tables):
    data_dir = folders[tables]
    users = scored_outcomes(Warehouse.open(spark, data_dir)).toPandas()
    x = np.column_stack([np.ones(len(users)), users[list(SUB_SCORES)] / 100])
    weights, penalty = np.zeros(5), np.diag([0, *[0.001] * 4])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (probs - users.lapsed.to_numpy()) / len(x) + penalty @ weights
        weights -= np.linalg.solve(
            (x.T * probs * (1 - probs)) @ x / len(x) + penalty, gradient
        )

    terms = ("intercept", "recency", "frequency", "monetary", "activity")
    assert jobs.learned_score_weights(spark, data_dir).collect() == [
        (term, pytest.approx(weight, abs=0.005), len(users))
        for term, weight in zip(terms, weights, strict=True)
    ]


def test_churn_model_outperforms_churn_score_and_constant_baseline(spark, sample_dir):
    result = jobs.churn_model(spark, sample_dir)
    expected = fetch_sql_rows(
        sample_dir, "SELECT user_id, churn_score, lapsed FROM ${backtest_outcomes}"
    )
    assert_same_rows(result.drop("lapse_probability").collect(), expected)
    users = result.toPandas()
    probs = users.lapse_probability
    lapsed = users.lapsed
    assert roc_auc(probs, lapsed) >= roc_auc(users.churn_score, lapsed)
    assert ((probs - lapsed) ** 2).mean() < lapsed.var(ddof=0)


def test_revenue_model_outperforms_constant_baseline(spark, sample_dir):
    result = jobs.future_revenue_model(spark, sample_dir)
    query = "SELECT user_id, greatest(later_revenue, 0) FROM ${backtest_outcomes}"
    assert_same_rows(
        result.drop("predicted_revenue").collect(), fetch_sql_rows(sample_dir, query)
    )
    actual, predicted = np.log1p(result.drop("user_id").toPandas().to_numpy()).T
    assert np.sqrt(((actual - predicted) ** 2).mean()) <= 0.9 * actual.std()


def test_customer_models_learn_from_eleven_months_of_history(
    spark, large_sample_dir, tmp_path
):
    for name, ts_col in (
        ("users_raw", None),
        ("orders_raw", "created_at"),
        ("events_raw", "event_ts"),
    ):
        df = spark.read.parquet(f"{large_sample_dir}/{name}.parquet")
        recent_df = df.where(f"{ts_col} >= '2024-08-01'") if ts_col else df
        recent_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    users = jobs.churn_model(spark, str(tmp_path)).toPandas()
    probs = users.lapse_probability
    lapsed = users.lapsed
    assert roc_auc(probs, lapsed) >= roc_auc(users.churn_score, lapsed)
    assert ((probs - lapsed) ** 2).mean() < lapsed.var(ddof=0)
    revenues = (
        jobs.future_revenue_model(spark, str(tmp_path)).drop("user_id").toPandas()
    )
    actual, predicted = np.log1p(revenues.to_numpy()).T
    assert np.sqrt(((actual - predicted) ** 2).mean()) <= 0.9 * actual.std()


@pytest.mark.parametrize("job", [jobs.churn_model, jobs.future_revenue_model])
def test_customer_models_do_not_leak_post_cutoff_data(
    spark, awkward, awkward_dir, tmp_path, job
):
    ((snapshot_date,),) = fetch_sql_rows(awkward_dir, "FROM ${snapshot_date}")

    def reassign_post_cutoff_rows(rows: list[dict], ts_col: str) -> list[dict]:
        cutoff = snapshot_date - LAPSE_HORIZON
        return [
            (
                row | {"user_id": "u1"}
                if row[ts_col] and row[ts_col].date() > cutoff
                else row
            )
            for row in rows
        ]

    leaky_field_overrides = {
        "last_login_at": None,
        "is_active": 0,
        "lifetime_value": 0.0,
    }
    changed_dir = write_inputs(
        tmp_path,
        users_raw=[row | leaky_field_overrides for row in awkward["users_raw"]],
        orders_raw=reassign_post_cutoff_rows(awkward["orders_raw"], "created_at"),
        events_raw=reassign_post_cutoff_rows(awkward["events_raw"], "event_ts"),
    )
    original = collect_predictions(job, spark, awkward_dir)
    assert len(set(original.values())) > 1 and min(original.values()) >= 0
    assert collect_predictions(job, spark, changed_dir) == pytest.approx(original)


def test_latency_model_outperforms_per_fingerprint_median(spark, sample_dir):
    baseline = fetch_sql_rows(
        sample_dir,
        """
        WITH successes AS (
            SELECT *, started_at::DATE > (SELECT max(started_at)::DATE FROM query_log) - 3 AS test
            FROM ${logged_queries} WHERE error_code IS NULL AND latency_ms > 0
        ),
        usual AS (SELECT fingerprint, ln(latency_ms) AS time FROM successes WHERE NOT test)
        SELECT query_id, abs(ln(latency_ms) - coalesce(own, (SELECT median(time) FROM usual)))
        FROM successes
        LEFT JOIN (SELECT fingerprint, median(time) AS own FROM usual GROUP BY 1)
            USING (fingerprint)
        WHERE test
        """,
    )
    queries = jobs.query_latency_model(spark, sample_dir).toPandas()
    assert sorted(queries.query_id) == sorted(dict(baseline))
    errors = np.log(queries.latency_ms / queries.expected_latency_ms).abs()
    assert errors.mean() <= 0.9 * np.mean([error for _, error in baseline])


def test_volume_forecast_outperforms_per_database_mean(spark, large_sample_dir):
    forecast = jobs.query_volume_forecast(spark, large_sample_dir).toPandas()
    log_rows = fetch_sql_rows(
        large_sample_dir, "SELECT db_name, hour_start FROM ${logged_queries}"
    )
    log = pd.DataFrame(log_rows, columns=["db_name", "hour_start"])
    training = log[log.hour_start < forecast.hour_start.min()]
    training_hours = (forecast.hour_start.min() - log.hour_start.min()) / timedelta(
        hours=1
    )
    means = forecast.db_name.map(training.db_name.value_counts() / training_hours)

    counts = log.value_counts()
    assert len(forecast) == 48 * training.db_name.nunique()
    assert all(counts.get(tuple(row[:2]), 0) == row[2] for row in forecast.to_numpy())
    mae = (forecast.forecast_count - forecast.actual_count).abs().mean()
    assert mae <= 0.85 * (means - forecast.actual_count).abs().mean()


def test_query_log_models_do_not_leak_test_data(spark, awkward, awkward_dir, tmp_path):
    log = awkward["query_log"]
    last_day = max(row["started_at"] for row in log if row["started_at"]).date()
    recent = [
        row for row in log if row["started_at"] and row["started_at"].date() == last_day
    ]
    added = [
        row | {"query_id": row["query_id"] + 10**6, "latency_ms": 9e6} for row in recent
    ]
    changed_dir = write_inputs(tmp_path, query_log=log + added)

    original = collect_predictions(jobs.query_latency_model, spark, awkward_dir)
    changed = collect_predictions(jobs.query_latency_model, spark, changed_dir)
    assert len(changed) > len(original) and all(
        0 < ms < np.inf for ms in changed.values()
    )
    assert {query_id: changed[query_id] for query_id in original} == pytest.approx(
        original
    )
    assert_same_rows(
        jobs.query_volume_forecast(spark, changed_dir).drop("actual_count").collect(),
        jobs.query_volume_forecast(spark, awkward_dir).drop("actual_count").collect(),
    )
