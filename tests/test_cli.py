"""Test that each CLI command runs using only its command-line arguments."""

import json
import shutil

import pytest

from bootroom import read_csv
from bootroom.cli import main
from bootroom.sources.published import PublishedTable
from tests.support import collect_sorted_rows


@pytest.fixture
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_clean_csv(spark, tmp_path, output):
    (tmp_path / "raw.csv").write_text("age,wage\n 20,€1M\nold,\n", "utf-8")
    main(["clean-csv", str(tmp_path / "raw.csv"), output, "--single-file"])
    assert collect_sorted_rows(read_csv(spark, output)) == [
        (None, None),
        ("20", "1000.0"),
    ]


def test_clean_files(spark, tmp_path, output):
    (tmp_path / "a.csv").write_text("\ufeffage,wage\n20,€1M", "utf-8")
    # Simulate corruption with an invalid UTF-8 byte.
    (tmp_path / "b.csv").write_bytes(b"wage,age\r\n\x801M,30\r\n")
    main(["clean-files", f"{tmp_path}/*.csv", output])
    assert collect_sorted_rows(spark.read.parquet(output), "age", "wage") == [
        (20, 1000),
        (30, None),
    ]


@pytest.mark.parametrize(
    "command", [["quarantine"], ["consolidate"], ["run", "team_directory"]]
)
def test_command_writes_parquet_table(spark, small, output, command):
    main([*command, small, output])
    assert spark.read.parquet(output).count() > 0


def test_replay_releases_quarantined_records(spark, small, output):
    main(["quarantine", small, output])
    main(["replay", output])
    assert (
        PublishedTable(spark, output).read().filter("status = 'released'").count() > 0
    )


def test_quality_gate_prints_results_as_json_lines(spark, small, output, capsys):
    main(["gate", small, output])
    results = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert (
        sum(result["published_rows"] for result in results)
        == spark.read.parquet(output).count()
        > 0
    )


@pytest.mark.parametrize("command", ["load", "publish", "merge"])
def test_command_writes_published_table(spark, small, output, command):
    main([command, small, output])
    assert PublishedTable(spark, output).read().count() > 0


@pytest.mark.parametrize("job", ["players", "updates", "latest", "quality", "alerts"])
def test_streaming_job_writes_output(spark, small, tmp_path, output, job):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    shutil.copy(
        f"{small}/{'player_rows' if job == 'players' else 'player_updates'}.parquet",
        landing_dir,
    )
    main(
        [
            "stream",
            job,
            str(landing_dir),
            output,
            str(tmp_path / "checkpoint"),
            "--data-dir",
            small,
            "--max-writes",
            "1",
        ]
    )
    output_df = (
        PublishedTable(spark, output).read()
        if job in ("latest", "quality")
        else spark.read.parquet(output)
    )
    assert output_df.count() > 0


def test_lists_queries_and_rejects_unknown_query(capsys, output):
    main(["list"])
    assert "clean_player_table" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["run", "no_such_query", "data", output])
