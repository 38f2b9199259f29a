"""Tests for schema validation, scratch storage, store transactions and CSV I/O."""

import csv
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import asc, format_string, md5

from holdfast.session import run_concurrently
from holdfast.sources import scratch
from holdfast.sources.csv_files import export_report, read_report, read_as_strings
from holdfast.sources.deliveries import read_lines
from holdfast.sources.files import Files
from holdfast.sources.schemas import LINES
from holdfast.sources.store import Store
from holdfast.sources.tables import SchemaError, conform_to_schema, small_table
from tests.compare import assert_same_rows
from tests.inputs import write_csv_files


def create_key_value_df(spark, mapping):
    return small_table(spark, list(mapping.items()), "key int, value int")


def read_table_as_dict(store, table_name="t"):
    rows = store.read(table_name).collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_schema_error_lists_all_mismatches(spark):
    invalid_df = small_table(spark, [], "file_name string, line_no string")
    with pytest.raises(
        SchemaError, match="line_no should be bigint but is string; .* missing"
    ):
        conform_to_schema(invalid_df, LINES, "lines")


def test_schema_accepts_narrower_types_and_reordered_or_extra_columns(spark):
    compatible_df = small_table(
        spark, [], "extra date, line string, line_no int, file_name string"
    )
    assert conform_to_schema(compatible_df, LINES, "lines").schema == LINES


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        (scoped_df,) = run_concurrently(
            spark, lambda: scratch.materialize(spark.range(3))
        )
        scratch_file = Path(scoped_df.inputFiles()[0].removeprefix("file://"))
        assert scratch_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not scratch_file.exists()
    assert outer_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "a.setting.that.is.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.shared_folder(spark)


def test_interrupted_transaction_leaves_tables_unchanged(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.replace("t", create_key_value_df(spark, {1: 1}))
    with pytest.raises(InterruptedError), store.transaction() as txn:
        txn.replace("t", create_key_value_df(spark, {1: 2}))
        txn.replace("other", create_key_value_df(spark, {}))
        raise InterruptedError
    reopened = Store(spark, tmp_path)
    assert (reopened.snapshot().names(), read_table_as_dict(reopened)) == (
        ["t"],
        {1: 1},
    )
    assert [Path(folder).parent.name for folder in reopened.unused_folders()] == [
        "other",
        "t",
    ]


def test_snapshot_is_isolated_and_conflicting_commit_fails(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.replace("t", create_key_value_df(spark, {1: 1}))
    snapshot = store.snapshot()
    with pytest.raises(FileExistsError), store.transaction() as txn:
        txn.replace("t", create_key_value_df(spark, {1: 2}))
        Store(spark, tmp_path).replace("t", create_key_value_df(spark, {1: 3}))
    assert (read_table_as_dict(snapshot), read_table_as_dict(store)) == ({1: 1}, {1: 3})


@pytest.mark.side_by_side
def test_table_reads_as_single_parquet_scan_after_repeated_merges(strained, tmp_path):
    rng = random.Random(3)
    store = Store(strained, tmp_path)
    expected = {key: rng.randrange(2**30) for key in range(60_000)}
    store.replace("t", create_key_value_df(strained, expected))
    for step in range(10):
        *upsert_keys, delete_key = rng.sample([None, *range(-3, 8)], 4)
        with store.transaction() as txn:
            previous_folders, deletes_df = txn.folders("t"), create_key_value_df(
                strained, {delete_key: None}
            )
            txn.merge(
                "t",
                create_key_value_df(strained, dict.fromkeys(upsert_keys, step)),
                ["key"],
                deletes_df,
            )
        expected |= dict.fromkeys(upsert_keys, step)
        expected.pop(delete_key, None)
    assert read_table_as_dict(store) == expected

    folders = txn.folders("t")
    assert len(set(folders) - set(previous_folders)) <= 4 < len(folders)
    rows = [
        row
        for folder in folders
        for row in pq.read_table(tmp_path / folder).to_pylist()
    ]
    assert_same_rows([tuple(row.values()) for row in rows], list(expected.items()))
    plan = store.read("t")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan


@pytest.mark.side_by_side
def test_merging_sequential_ids_rewrites_few_partitions(spark, tmp_path):
    def create_sequential_df(start: int, end: int):
        keys_df = spark.range(start, end).select(
            format_string("O%09d", "id").alias("key")
        )
        return keys_df.withColumn("value", md5("key"))

    with Store(spark, tmp_path).transaction() as txn:
        txn.merge("t", create_sequential_df(0, 150_000), ["key"])
        previous_folders = txn.folders("t")
        txn.merge("t", create_sequential_df(150_000, 150_300), ["key"])
    assert (
        len(set(txn.folders("t")) - set(previous_folders))
        <= 3
        < 30
        < len(previous_folders)
    )
    assert txn.read("t").count() == 150_300


def test_cleanup_deletes_only_folders_written_and_replaced_by_same_job(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("holdfast.sources.store.GRACE_SECONDS", 0)
    Store(spark, tmp_path).replace("t", create_key_value_df(spark, {1: 0}))
    store = Store(spark, tmp_path)
    (previous_run_folder,) = store.snapshot().folders("t")
    for value in (1, 2, 3):
        store.replace("t", create_key_value_df(spark, {1: value}))
    assert read_table_as_dict(store) == {1: 3}
    assert list(store.unused_folders()) == [str(tmp_path / previous_run_folder)]


def test_export_preserves_special_characters_and_overwrites_report(spark, tmp_path):
    # Synthetic edge cases that a CSV writer could corrupt.
    texts = [
        'a,"b"',
        " x ",
        "c\\",
        '\\"',
        "d\r\ne\nf\rg",
        "Zoë \U0001f600",
        "#1",
        "\t",
        "",
        None,
    ]
    rows = [(index, text, 12_345_678.91 * index) for index, text in enumerate(texts)]
    report_df = small_table(spark, rows[::-1], "place int, text string, amount double")

    export_report(report_df.limit(1), [asc("place")], str(tmp_path), "report")
    path = export_report(report_df, [asc("place")], str(tmp_path), "report")

    assert [entry.name for entry in tmp_path.iterdir() if entry.name[0] != "."] == [
        "report.csv"
    ]
    assert Path(path).read_bytes().startswith(b"place,text,amount\r\n0,")
    with open(path, encoding="utf-8", newline="") as file:
        assert [row["text"] for row in csv.DictReader(file)] == [
            text or "" for text in texts
        ]
    expected = [(index, text or None, amount) for index, text, amount in rows]
    assert read_report(spark, path, report_df.schema).collect() == expected


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_line_numbers_are_correct_across_file_splits(spark, tmp_path, line_end):
    lines = [
        {"file_name": name, "line_no": line_no, "line": "x" * (line_no % 7)}
        for name in ("a b+c%20.csv", "d.csv")
        for line_no in range(1, 400)
    ]
    write_csv_files(tmp_path / "things_csv", lines, line_end)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    assert_same_rows(
        read_lines(session, str(tmp_path), "things_csv").collect(),
        [tuple(line.values()) for line in lines],
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("line_end", "stray"), [("\n", ""), ("\r\n", ""), ("\n", '5",disk\n')]
)
def test_large_csv_is_split_unless_it_has_a_stray_quote(
    spark, tmp_path, line_end, stray
):
    # Synthetic values with embedded quotes and line breaks, some longer than an input split.
    rng = random.Random(2)
    tokens = ['"', ",", "\n", "\r\n", "\n\n", "a", "é "]
    texts = ["".join(rng.choices(tokens, k=rng.choice([1, 5, 400]))) for _ in range(60)]
    rows = [
        (str(index), text) for index, text in enumerate([*texts, "a\n" * 900, "end"])
    ]
    with (tmp_path / "large.csv").open("w", encoding="utf-8", newline="") as file:
        file.write(f"number,text{line_end}{stray}")
        csv.writer(file, lineterminator=line_end).writerows(rows)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    result_df = read_as_strings(session, str(tmp_path / "large.csv"))
    assert_same_rows(result_df.collect(), rows + [('5"', "disk")] * bool(stray))
    assert (len(result_df.inputFiles()) > 10) == (not stray)


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", ["upload", "_up[1]"])
def test_stray_quote_disables_splitting_only_for_affected_file(spark, tmp_path, name):
    rows = [(str(index), f"two\nlines {index}") for index in range(400)]
    (upload_dir := tmp_path / name).mkdir()
    with (upload_dir / "large.csv").open("w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([("number", "text"), *rows])
    # The stray quote is synthetic test data.
    (upload_dir / "a b+c%20.csv").write_text('number,text\n5",disk\n')
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    result_df = read_as_strings(session, str(upload_dir))
    assert_same_rows(result_df.collect(), [*rows, ('5"', "disk")])
    assert len(result_df.inputFiles()) > 10


@pytest.mark.parametrize("mounted", [False, True])
def test_copy_runs_on_executors_when_arrow_supports_filesystem(
    spark, tmp_path, caplog, mounted
):
    contents = {"a b%20.csv": b"a\r\n1\r\n", "inner/b.csv.gz": bytes(range(256))}
    (tmp_path / "_up[1]/inner").mkdir(parents=True)
    for name, data in contents.items():
        (tmp_path / "_up[1]" / name).write_bytes(data)
    session = spark.newSession()
    sc = spark.sparkContext
    session.conf.set("fs.viewfs.mounttable.uploads.link./data", tmp_path.as_uri())
    source = f"{'viewfs://uploads/data' if mounted else tmp_path}/_up[1]"
    sc.setLocalProperty("spark.jobGroup.id", source)
    Files(session, source).copy(source, str(tmp_path / "copy"))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert {
        name: (tmp_path / "copy" / name).read_bytes() for name in contents
    } == contents
    assert sc.statusTracker().getJobIdsForGroup(source)
    assert ("not copied in a task" in caplog.text) == mounted


@pytest.mark.parametrize(
    ("header", "columns"),
    [("\ufeffa,b,c", ["a", "b", "c"]), (",x,x", ["_c0", "x1", "x2"])],
)
def test_parses_headers_with_bom_or_blank_and_duplicate_names(
    spark, tmp_path, header, columns
):
    (tmp_path / "export.csv").write_text(f"{header}\n#1, 2 ,\n", encoding="utf-8")
    result_df = read_as_strings(spark, str(tmp_path))
    assert (result_df.columns, result_df.collect()) == (columns, [("#1", " 2 ", None)])


def test_rejects_mismatched_headers_in_same_folder(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "other.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_as_strings(spark, str(tmp_path)).collect()
