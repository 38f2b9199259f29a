"""Test warehouse builds and refreshes: failure recovery, idempotency and downstream reports."""

import csv
import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest

from holdfast.catalog import JOBS
from holdfast.ingest.jobs import upsert_orders
from holdfast.plans import jobs
from holdfast.plans.build import TABLES, VIEWS
from holdfast.sources.schemas import ORDERS, UPLOADED_QUERY_LOG, USERS
from holdfast.sources.store import Store
from holdfast.sources.tables import SchemaError
from tests.compare import (
    assert_matches_definition,
    assert_matches_sql,
    assert_same_rows,
    fetch_sql_rows,
)
from tests.inputs import (
    add_input_file,
    make_csv_file_rows,
    event,
    order,
    user,
    write_inputs,
    write_rows,
)

FEEDS = ("users_csv", "orders_csv", "events_csv")


@contextmanager
def failing_at(table_folder: Path) -> Iterator[None]:
    """Inject and expect a write failure by creating a file at the table's directory path."""
    table_folder.touch()
    with pytest.raises(Exception, match=table_folder.name):
        yield
    table_folder.unlink()


@pytest.fixture(scope="module")
def built_dir(spark, awkward_dir, tmp_path_factory) -> str:
    """Return the directory of a warehouse rebuilt after its first build failed partway."""
    output_dir = str(tmp_path_factory.mktemp("built"))
    with failing_at(Path(output_dir, "user_features")):
        jobs.warehouse_build(spark, awkward_dir, output_dir)
    assert Store(spark, output_dir).snapshot().names() == []
    jobs.warehouse_build(spark, awkward_dir, output_dir)
    return output_dir


@pytest.mark.parametrize(
    ("table", "definition"),
    [
        ("user_features", "user_features"),
        ("churn_scores", "churn_scores"),
        ("revenue_at_risk", "revenue_at_risk"),
        ("repeated_keys", "dq_duplicate_keys"),
        ("orphans", "dq_orphans"),
    ],
)
def test_build_writes_each_table(spark, built_dir, awkward_dir, table, definition):
    assert_matches_definition(
        Store(spark, built_dir).read(table), definition, awkward_dir
    )


@pytest.mark.parametrize(
    "name",
    [
        "churn_risk_users",
        "vip_customers",
        "score_drivers",
        "cohort_retention",
        "score_backtest",
    ],
)
def test_reports_run_on_built_warehouse_without_raw_inputs(
    spark, built_dir, awkward_dir, name
):
    assert_matches_definition(JOBS[name](spark, built_dir), name, awkward_dir)


@pytest.mark.parametrize("name", VIEWS)
def test_new_session_loads_views_from_warehouse_dir_only(
    spark, built_dir, awkward_dir, name
):
    session = spark.newSession()
    Store(session, built_dir).snapshot().register()
    view = session.sql(f"SELECT * FROM {name}")
    assert all(built_dir in file for file in view.inputFiles())
    assert_matches_definition(view, name, awkward_dir, in_order=True)


def test_registering_views_triggers_no_spark_jobs(spark, built_dir):
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    Store(spark.newSession(), built_dir).snapshot().register()
    assert scheduler.numTotalJobs() == jobs_before


def open_in_duckdb(folder: Path) -> tuple[duckdb.DuckDBPyConnection, list[dict]]:
    conn = duckdb.connect()
    catalog = json.loads((folder / "catalog.json").read_text())
    for entry in catalog:
        if entry["kind"] == "table":
            statement = f"FROM '{folder / entry['folder']}/*.parquet'"
        else:
            statement = (folder / entry["file"]).read_text()
        conn.sql(f"CREATE VIEW {entry['name']} AS {statement}")
    return conn, catalog


@pytest.mark.side_by_side
def test_publish_is_atomic_and_readable_by_duckdb(spark, awkward, tmp_path):
    data_dir = write_inputs(tmp_path, **awkward | {"users_csv": []})
    output_dir = tmp_path / "out"
    jobs.warehouse_publish(spark, data_dir, output_dir)
    _, initial_catalog = open_in_duckdb(output_dir)
    add_input_file(data_dir, "users_csv", awkward["users_csv"])
    (output_dir / "published").rename(tmp_path / "aside")
    with failing_at(output_dir / "published"):
        jobs.warehouse_publish(spark, data_dir, output_dir)
    (tmp_path / "aside").rename(output_dir / "published")
    assert open_in_duckdb(output_dir)[1] == initial_catalog

    stats = jobs.warehouse_publish(spark, data_dir, output_dir).collect()
    conn, catalog = open_in_duckdb(output_dir)
    unchanged_tables = [entry["name"] for entry in catalog if entry in initial_catalog]
    assert unchanged_tables == ["orders_clean", "events_clean"]
    merge_jobs = {
        "users": "upsert_users",
        "orders": "upsert_orders",
        "events": "append_events",
    }
    clean_ctes = [
        f"{feed}_clean AS (SELECT * EXCLUDE change_type FROM ${{{job}}})"
        for feed, job in merge_jobs.items()
    ]
    raw_ctes = ", ".join(f"{feed}_raw AS (FROM {feed}_clean)" for feed in merge_jobs)
    expected_stats = []
    for entry in (entry for entry in catalog if entry["name"] in (*TABLES, *VIEWS)):
        name = entry["name"]
        source = (
            name if name.endswith("_clean") else f"(WITH {raw_ctes} FROM ${{{name}}})"
        )
        expected = fetch_sql_rows(
            data_dir, f"WITH {', '.join(clean_ctes)} FROM {source}"
        )
        assert_same_rows(conn.view(name).fetchall(), expected, in_order=name in VIEWS)
        for index, column in enumerate(entry["columns"]):
            values = [row[index] for row in expected if row[index] is not None]
            distinct_count = len(set(values)) if column["type"] == "string" else None
            is_numeric = values and column["type"] in ("int", "bigint", "double")
            counts = (len(expected), len(expected) - len(values), distinct_count)
            total = float(sum(values)) if is_numeric else None
            expected_stats.append((name, column["name"], *counts, total))
    assert_same_rows(stats, expected_stats)


@pytest.mark.side_by_side
def test_empty_warehouse_is_published_with_full_schema(spark, empty_dir):
    stats = jobs.warehouse_publish(spark, empty_dir).collect()
    assert {row.object_name for row in stats} == {*TABLES, *VIEWS}
    assert {(row.row_count, row.null_count, row.value_sum) for row in stats} == {
        (0, 0, None)
    }


@pytest.mark.side_by_side
@pytest.mark.parametrize("amount", ["99999999999999999", "-99999999999999999"])
def test_extreme_amount_is_accepted_and_correction_restores_precision(
    spark, tmp_path, amount
):
    data_dir = write_inputs(
        tmp_path,
        users_raw=[user(f"u{n}") for n in range(30)],
        orders_raw=[order(f"o{n}", f"u{n}", "2025-01-01", 10.01) for n in range(30)],
        events_raw=[event(f"e{n}", f"u{n}", "2025-01-01") for n in range(30)],
    )
    later_order = order("later", None, "2025-02-01")
    for file_name, raw_amount in (("a.csv", amount), ("b.csv", "0.02")):
        lines = make_csv_file_rows(
            file_name,
            ORDERS,
            [order("typo", "u0", "2025-01-01", raw_amount), later_order],
        )
        add_input_file(data_dir, "orders_csv", lines)
        daily_df = JOBS["stream_order_revenue"](spark, data_dir, tmp_path / "live")
        monthly_df = JOBS["revenue_restatements"](spark, data_dir)
        buyers_df = jobs.warehouse_refresh(spark, data_dir, tmp_path / "out")
        day, month, buyer = (
            min(df.collect()) for df in (daily_df, monthly_df, buyers_df)
        )
        totals = (day.net_revenue, month.current_revenue, buyer.total_revenue)
        expected = [float(raw_amount) + baseline for baseline in (300.3, 300.3, 10.01)]
        assert totals == pytest.approx(expected, rel=1e-15)
        expected_at_risk = buyer.total_revenue * buyer.churn_score / 100
        assert buyer.revenue_at_risk == pytest.approx(
            expected_at_risk, rel=1e-12, abs=0.005
        )


def test_build_exports_both_reports_in_sorted_order(built_dir):
    def read_column(file_name: str, column: str) -> list[float]:
        with Path(built_dir, "exports", file_name).open(
            encoding="utf-8", newline=""
        ) as file:
            return [float(row[column]) for row in csv.DictReader(file)]

    ranks = read_column("action_list.csv", "global_priority_rank")
    losses = read_column("loss_summary.csv", "total_revenue_at_risk")
    assert ranks == sorted(ranks) != [] and losses == sorted(losses, reverse=True) != []


def test_build_validates_input_schemas_before_writing(spark, tmp_path):
    data_dir = write_inputs(tmp_path)
    write_rows(
        tmp_path / "users_raw.parquet/part-000.parquet",
        USERS.without("plan").schema,
        [],
    )
    with pytest.raises(SchemaError, match="users_raw: plan"):
        jobs.warehouse_build(spark, data_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()


@pytest.mark.side_by_side
def test_incremental_refresh_after_failure_matches_full_refresh(
    spark, awkward, tmp_path
):
    first_batch = {
        feed: [row for row in awkward[feed] if "_0" in row["file_name"]]
        for feed in FEEDS
    }
    data_dir = write_inputs(tmp_path, **awkward | first_batch)
    output_dir = tmp_path / "out"
    jobs.user_features_incremental(spark, data_dir, output_dir)

    for feed in FEEDS:
        add_input_file(
            data_dir,
            feed,
            [row for row in awkward[feed] if row not in first_batch[feed]],
        )
    with failing_at(output_dir / "churn_scores"):
        jobs.warehouse_refresh(spark, data_dir, output_dir)

    commits = []
    for _ in range(2):
        refreshed = jobs.warehouse_refresh(spark, data_dir, output_dir)
        assert_matches_definition(refreshed, "warehouse_refresh", data_dir)
        commits.append(set(output_dir.glob("_commits/*.json")))
    assert commits[0] == commits[1]
    features = Store(spark, output_dir).read("user_features")
    assert_matches_definition(features, "user_features_incremental", data_dir)


@pytest.mark.side_by_side
def test_incremental_features_include_upserts_from_another_job(
    spark, awkward, tmp_path
):
    data_dir = write_inputs(tmp_path, **awkward | dict.fromkeys(FEEDS, ()))
    jobs.user_features_incremental(spark, data_dir, tmp_path / "out")
    add_input_file(data_dir, "orders_csv", awkward["orders_csv"])
    upsert_orders(spark, data_dir, tmp_path / "out")
    features = jobs.user_features_incremental(spark, data_dir, tmp_path / "out")
    assert_matches_definition(features, "user_features_incremental", data_dir)


@pytest.mark.side_by_side
def test_refresh_without_csv_feeds_leaves_segments_unchanged(spark, awkward, tmp_path):
    for table in ("users_raw", "orders_raw", "events_raw"):
        add_input_file(tmp_path, table, awkward[table])
    users = jobs.warehouse_refresh(spark, str(tmp_path)).collect()
    assert users and all(user.segment == user.previous_segment for user in users)


@pytest.mark.side_by_side
def test_layer_stored_in_input_dir_is_recomputed_not_copied(spark, awkward, tmp_path):
    folder = write_inputs(
        tmp_path, **awkward | {"orders_raw": awkward["orders_raw"][:300]}
    )
    for name in ("user_features", "revenue_at_risk"):
        JOBS[name](spark, folder, folder)
    add_input_file(folder, "orders_raw", awkward["orders_raw"][300:])
    assert_matches_definition(
        JOBS["user_features"](spark, folder, folder), "user_features", folder
    )
    assert_matches_definition(
        JOBS["churn_risk_users"](spark, folder), "churn_risk_users", folder
    )


@pytest.mark.side_by_side
def test_upsert_users_merges_into_clean_users_output(spark, awkward_dir, tmp_path):
    for _ in range(2):
        JOBS["clean_users"](spark, awkward_dir, tmp_path)
        merged = JOBS["upsert_users"](spark, awkward_dir, tmp_path)
        assert_matches_definition(merged, "upsert_users", awkward_dir)


@pytest.mark.side_by_side
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_upload_populates_all_dashboard_tables(
    spark, awkward, awkward_dir, tmp_path, line_end
):
    (tmp_path / "upload").mkdir()
    with (tmp_path / "upload/log.csv").open("w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, lineterminator=line_end, quoting=csv.QUOTE_NOTNULL)
        columns = UPLOADED_QUERY_LOG.columns
        writer.writerows(
            [columns, *([row[c] for c in columns] for row in awkward["query_log"])]
        )

    jobs.query_dashboard_refresh(spark, str(tmp_path / "upload"), tmp_path / "out")

    snapshot = Store(spark, tmp_path / "out").snapshot()
    expected_sql = "SELECT DISTINCT * EXCLUDE (table_names) FROM query_log"
    assert_matches_sql(snapshot.read("queries"), expected_sql, awkward_dir)
    reports = set(snapshot.names()) - {"queries"}
    assert len(reports) == 9
    for name in reports:
        assert_matches_definition(snapshot.read(name), name, awkward_dir)
