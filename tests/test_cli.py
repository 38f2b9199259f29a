"""Test the command-line interface."""

import pytest

from holdfast.catalog import JOBS
from holdfast.cli import main
from tests.compare import assert_matches_definition


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


@pytest.mark.usefixtures("spark")
def test_sql_command_queries_stored_table(awkward_dir, tmp_path, capsys):
    main(["run", "clean_users", awkward_dir, "--output", str(tmp_path), "--rows", "1"])
    main(["sql", str(tmp_path), "SELECT concat('users: ', count(*)) FROM users_clean"])
    assert "users: 79" in capsys.readouterr().out


def test_save_option_writes_result_as_parquet(spark, awkward_dir, tmp_path):
    result_dir = str(tmp_path / "result")
    main(["run", "error_rate_hourly", awkward_dir, "--save", result_dir])
    assert_matches_definition(
        spark.read.parquet(result_dir), "error_rate_hourly", awkward_dir
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["no_such_job", "in"], "there is no job"),
        (["slow_queries", "in", "--output", "out"], "keeps no tables"),
        (["clean_users", "in", "--every", "1 minute"], "is not a stream"),
        (["stream_sessions", "in", "--every", "1 minute"], "needs --output"),
        (["slow_queries", "no-such-folder"], "Path does not exist"),
    ],
)
@pytest.mark.usefixtures("spark")
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit, match="2"):
        main(["run", *arguments])
    assert complaint in capsys.readouterr().err
