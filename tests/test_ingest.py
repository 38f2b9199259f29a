"""Test CSV ingestion: quarantine rules, idempotency and independence from how files are batched."""

import pytest

from holdfast.ingest import jobs
from holdfast.ingest.versions import build_versions
from holdfast.sources.schemas import EVENTS, ORDERS, USERS
from holdfast.sources.store import Store
from holdfast.sources.tables import small_table
from tests.compare import assert_matches_definition, assert_same_rows
from tests.inputs import (
    add_input_file,
    parse_timestamp,
    make_csv_file_rows,
    event,
    order,
    user,
    write_csv_files,
    write_inputs,
)

pytestmark = pytest.mark.side_by_side


def test_malformed_lines_are_quarantined_individually_and_unchanged(spark, tmp_path):
    # Synthetic lines, deliberately malformed for this test.
    malformed_lines = {
        '"e1,u,,,,,,': "bad_shape",
        "": "bad_shape",
        "e1,u,,,,,,,": "bad_shape",
        'e"1,u,,,,,,': "bad_shape",
        '"",u,,,,,yesterday,': "missing_key",
        "e1,u,,,,,2025-02-30 00:00:00,": "bad_value",
        "e1,u,,,,,,1e3": "bad_value",
    }
    valid_lines = [
        'e1, u ,"",,,"/a,""b""",2025-01-02 03:04:05,-1',
        "e1,sent again,,,,,,",
    ]
    write_csv_files(
        tmp_path / "events_csv",
        make_csv_file_rows("a.csv", EVENTS, [*malformed_lines, *valid_lines]),
    )

    loaded_df = jobs.load_events_csv(spark, str(tmp_path), tmp_path / "out")

    assert loaded_df.collect() == [
        (
            "e1",
            " u ",
            None,
            None,
            None,
            '/a,"b"',
            parse_timestamp("2025-01-02 03:04:05"),
            -1.0,
            "a.csv",
            9,
        )
    ]
    assert_same_rows(
        Store(spark, tmp_path / "out").read("events_delivered_quarantine").collect(),
        [
            ("a.csv", line_no, *line_and_reason)
            for line_no, line_and_reason in enumerate(malformed_lines.items(), start=2)
        ],
    )


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (jobs.upsert_users, "users"),
        (jobs.upsert_orders, "orders"),
        (jobs.append_events, "events"),
    ],
)
def test_incremental_loads_match_definition_and_are_idempotent(
    spark, awkward, tmp_path, job, feed
):
    table_name = f"{feed}_csv"
    output_dir = tmp_path / "out"
    first_batch = [
        line for line in awkward[table_name] if line["file_name"] == f"{feed}_0.csv"
    ]
    data_dir = write_inputs(tmp_path, **awkward | {table_name: first_batch})
    job(spark, data_dir, output_dir)
    add_input_file(
        data_dir,
        table_name,
        [line for line in awkward[table_name] if line not in first_batch],
    )
    job(spark, data_dir, output_dir)

    assert_matches_definition(job(spark, data_dir, output_dir), job.__name__, data_dir)
    quarantine_df = Store(spark, output_dir).read(f"{feed}_clean_quarantine")
    assert 0 < quarantine_df.count() == quarantine_df.distinct().count()


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (jobs.load_orders_csv, "orders"),
        (jobs.load_events_csv, "events"),
        (jobs.user_history, "users"),
    ],
)
def test_out_of_order_csv_files_match_landing_table_load(
    spark, awkward, awkward_dir, tmp_path, job, feed
):
    add_input_file(tmp_path, "users_raw", awkward["users_raw"])
    late_lines = [
        line for line in awkward[f"{feed}_csv"] if line["file_name"] == f"{feed}_0.csv"
    ]
    for lines in (
        [line for line in awkward[f"{feed}_csv"] if line not in late_lines],
        late_lines,
    ):
        write_csv_files(tmp_path / f"{feed}_csv", lines, "\r\n")
        loaded_df = job(spark, str(tmp_path), tmp_path / "out")
    assert_matches_definition(loaded_df, job.__name__, awkward_dir)


def test_file_split_across_landing_batches_is_fully_loaded(spark, tmp_path):
    lines = make_csv_file_rows(
        "a.csv", ORDERS, [*(order(str(n), "u", None) for n in range(10)), "broken"]
    )
    for batch in (lines[6:], lines[:6]):
        add_input_file(tmp_path, "orders_csv", batch)
        loaded_df = jobs.load_orders_csv(spark, str(tmp_path), tmp_path / "out")
    assert loaded_df.count() == 10
    assert (
        Store(spark, tmp_path / "out").read("orders_delivered_quarantine").count() == 1
    )


def test_partially_written_line_is_removed_from_quarantine_once_complete(
    spark, tmp_path
):
    lines = make_csv_file_rows(
        "a.csv", ORDERS, [order(str(n), "u", None) for n in range(3)]
    )
    for file_snapshot in ([*lines[:2], lines[2] | {"line": "1,u"}], lines):
        write_csv_files(tmp_path / "orders_csv", file_snapshot)
        loaded_df = jobs.load_orders_csv(spark, str(tmp_path), tmp_path / "out")
    assert loaded_df.count() == 3
    assert Store(spark, tmp_path / "out").read("orders_delivered_quarantine").isEmpty()


def test_load_report_stores_rejected_lines(spark, tmp_path):
    lines = make_csv_file_rows("a.csv", USERS, [user("u"), " cut,off"])
    jobs.csv_load_report(
        spark, write_inputs(tmp_path, users_csv=lines), tmp_path / "out"
    )
    rejected = Store(spark, tmp_path / "out").read("rejected_lines").collect()
    assert rejected == [("users", "a.csv", 3, " cut,off", "bad_shape")]


@pytest.mark.parametrize("stretch_lines", [1, 2, 3, 100])
def test_scd2_versions_span_chunk_and_file_boundaries(spark, stretch_lines):
    plans = {
        (None, None): "x",
        ("a", 2): "x",
        ("a", 3): None,
        ("a", 4): None,
        ("a", 5): None,
    }
    plans |= {("b", 2): None, ("b", 3): "x", ("b", 4): "y", ("c", 2): "y"}
    records_df = small_table(
        spark,
        [
            ("u", *source_position, plan, "Peru", None)
            for source_position, plan in plans.items()
        ],
        "user_id string, file_name string, line_no int, plan string, country string, is_active int",
    )
    versions_df = build_versions(records_df, stretch_lines).drop(
        "user_id", "country", "is_active"
    )
    assert sorted(versions_df.collect()) == [
        (1, "x", None, None, "a", 3, False),
        (2, None, "a", 3, "b", 3, False),
        (3, "x", "b", 3, "b", 4, False),
        (4, "y", "b", 4, None, None, True),
    ]


@pytest.mark.parametrize("name", ["sales [1].CSV", "_sales"])
def test_profiles_arbitrary_csv_and_overwrites_profile_on_rerun(
    strained, tmp_path, name
):
    (tmp_path / name).write_text("gone,too,three,four,five\n")
    header_only = jobs.dataset_profile(
        strained, tmp_path / name, tmp_path / "out"
    ).first()
    assert header_only[3:] == (0, 0, 0, False, *[None] * 5)

    lines = ["unit.price,note,id,empty", '1.0,"b,""\\\n",9007199254740993,', '1,"",,']
    lines += ['-.5e1, a ,9007199254740992,""', '20,"b,""\\\n",,', "3, a ,,", "4,7,,"]
    (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    jobs.dataset_profile(strained, tmp_path / name, tmp_path / "out")
    profile_df = (
        Store(strained, tmp_path / "out").read("dataset_profile").orderBy("position")
    )
    assert profile_df.select("dataset").distinct().collect() == [
        (name.removesuffix(".CSV"),)
    ]
    assert profile_df.drop("dataset").collect() == [
        ("unit.price", 1, 6, 0, 5, True, -5.0, 2.0, 20.0, None, None),
        ("note", 2, 6, 1, 3, False, None, None, None, " a ", 2),
        ("id", 3, 6, 4, 2, True, *[2.0**53] * 3, None, None),
        ("empty", 4, 6, 6, 0, False, *[None] * 5),
    ]


def test_auto_load_derives_table_name_from_file_name(spark, tmp_path):
    (tmp_path / "any thing.csv").write_text("n,word\n1,a\n2,b\n")
    report_df = jobs.csv_auto_load(spark, str(tmp_path), tmp_path / "out")
    assert report_df.collect() == [("any_thing_csv", "n bigint, word string", 2, 0)]
    stored_df = Store(spark, tmp_path / "out").read("any_thing_csv").select("n", "word")
    assert sorted(stored_df.collect()) == [(1, "a"), (2, "b")]


def test_drift_is_flagged_when_column_becomes_all_null(spark, tmp_path):
    baseline_rows = [
        event(str(n), "u", "2025-01-01", platform="web") for n in range(50)
    ]
    null_platform_rows = [row | {"platform": None} for row in baseline_rows]
    lines = make_csv_file_rows("1.csv", EVENTS, baseline_rows) + make_csv_file_rows(
        "2.csv", EVENTS, null_platform_rows
    )
    data_dir = write_inputs(tmp_path, events_raw=baseline_rows, events_csv=lines)
    assert_same_rows(
        jobs.dq_delivery_drift(spark, data_dir).where("has_drifted").collect(),
        [("events", "2.csv", "platform", 50, 1.0, 0.0, 10.0, True)],
    )


def test_auto_load_sanitizes_column_names_and_infers_schema(spark, tmp_path):
    rows = [f"{n},{n}.5,2025-01-01 00:00:{n:02},x" for n in range(19)]
    dataset_dir = tmp_path / "things_csv"
    dataset_dir.mkdir()
    (dataset_dir / "a.csv").write_text(
        "\n".join(["Line,unit.price,,line", *rows, "oops,1,,y", ""])
    )
    (tmp_path / "nothing_csv").mkdir()

    report_df = jobs.csv_auto_load(spark, str(tmp_path), tmp_path / "out")

    schema = "line_1 bigint, unit_price double, column timestamp_ntz, line_4 string"
    assert report_df.collect() == [
        ("nothing_csv", "", 0, 0),
        ("things_csv", schema, 19, 1),
    ]
    assert_same_rows(
        Store(spark, tmp_path / "out").read("things_csv").collect(),
        [
            (
                n,
                n + 0.5,
                parse_timestamp(f"2025-01-01 00:00:{n:02}"),
                "x",
                "a.csv",
                n + 2,
            )
            for n in range(19)
        ],
    )
