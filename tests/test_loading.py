"""Tests for table overwrites, resumable loads and idempotent writes."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from bootroom.plans.quality.gates import (
    publish_passing_deliveries,
    release_recoverable_rows,
    write_accepted_and_quarantined,
)
from bootroom.plans.warehouse import loading
from bootroom.sources.folders import escape_glob
from bootroom.sources.published import PublishedTable
from bootroom.sources.scratch import (
    drop_materialized,
    materialize,
    get_shared_scratch_dir,
)
from tests.support import (
    make_df,
    players,
    make_raw_table,
    collect_sorted_rows,
    settings,
    utc,
)


def get_data_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def inject_commit_failure(monkeypatch, after):
    """Allow ``after`` commits to succeed, then raise ``InterruptedError`` instead of committing."""
    original_commit = PublishedTable.commit
    allowed_commits = iter(range(after))

    def commit_or_fail(table, staged):
        if next(allowed_commits, None) is None:
            raise InterruptedError
        original_commit(table, staged)

    monkeypatch.setattr(PublishedTable, "commit", commit_or_fail)


def test_staged_rows_are_invisible_until_committed(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path / "a [table]"), partition_by="part")
    staged = table.stage(
        make_df(spark, "part STRING, x INT", [("007", 1), ("7", 2), ("7\r\n", 3)])
    )
    with pytest.raises(FileNotFoundError):
        table.read()
    table.commit(staged)
    snapshot_df = table.read()
    table.stage(make_df(spark, "part STRING, x INT", [("007", 8)]))
    table.publish(make_df(spark, "part STRING, x INT", [("7", 9)]))
    assert collect_sorted_rows(table.read()) == [("007", 1), ("7", 9), ("7\r\n", 3)]
    assert collect_sorted_rows(snapshot_df) == [("007", 1), ("7", 2), ("7\r\n", 3)]
    assert sorted(table.partition_values()) == ["007", "7", "7\r\n"]
    assert [
        collect_sorted_rows(spark.read.parquet(escape_glob(folder)))
        for folder in table.stale_folders()
    ] == [[(8,)], [(2,)]]


def test_partition_column_is_persisted_and_enforced(spark, tmp_path):
    PublishedTable(spark, str(tmp_path), partition_by="part").publish(
        make_df(spark, "part STRING, x INT", [("a", 1)])
    )
    assert PublishedTable(spark, str(tmp_path)).partition_by == "part"
    with pytest.raises(ValueError, match="not partitioned by x"):
        PublishedTable(spark, str(tmp_path), partition_by="x")


def test_publish_rejects_partition_with_schema_mismatch(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path), partition_by="part")
    table.publish(make_df(spark, "part STRING, x INT, y INT", [("a", 1, 2)]))
    with pytest.raises(ValueError, match="columns differ"):
        table.publish(make_df(spark, "part STRING, x INT", [("b", 3)]))
    assert collect_sorted_rows(table.read()) == [("a", 1, 2)]


def test_empty_dataframe_overwrites_unpartitioned_table(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path))
    table.publish(spark.range(3))
    table.publish(spark.range(0))
    assert collect_sorted_rows(table.read()) == []


def test_republish_overwrites_only_requested_version(spark, tmp_path):
    initial_rows = [
        {"update_version": "010001", "full_name": " "},
        {"update_version": "020001"},
        {"update_version": "020001"},
    ]
    loading.publish_snapshots(players(spark, initial_rows), str(tmp_path))
    original_mtimes = get_data_file_mtimes(tmp_path / "update_version=010001")
    revised_df = players(
        spark,
        [
            {"update_version": version, "full_name": "New"}
            for version in ("010001", "020001")
        ],
    )
    table = loading.publish_snapshots(revised_df, str(tmp_path), version="020001")
    assert collect_sorted_rows(table.read(), "id", "update_version", "full_name") == [
        ("1", "010001", ""),
        ("2", "020001", "New"),
    ]
    assert (
        original_mtimes
        and get_data_file_mtimes(tmp_path / "update_version=010001") == original_mtimes
    )


def test_output_file_count_is_independent_of_task_count(spark, tmp_path):
    raw_df = players(spark, [{"update_version": f"20000{i % 3}"} for i in range(300)])
    shuffle_settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_settings):
        loading.publish_snapshots(raw_df, str(tmp_path))
    assert len(get_data_file_mtimes(tmp_path)) == 3


def test_interrupted_load_resumes_without_duplicates_or_rewrites(
    spark, tmp_path, monkeypatch
):
    raw_df = players(
        spark, [{"load_date": date(2020, 1, day)} for day in (1, 1, 2, 2, 3)]
    )
    table = PublishedTable(spark, str(tmp_path), partition_by="load_date")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_commit_failure(patch, after=1)
        loading.load_new_deliveries(raw_df, table, per_commit=1)
    committed_mtimes = get_data_file_mtimes(tmp_path / "load_date=2020-01-01")
    assert (
        get_data_file_mtimes(tmp_path / "load_date=2020-01-02")
        and table.read().count() == 2
    )

    assert loading.load_new_deliveries(raw_df, table) == ["2020-01-02", "2020-01-03"]
    assert loading.load_new_deliveries(raw_df, table) == []
    assert collect_sorted_rows(
        table.read(), "row_id", "load_date"
    ) == collect_sorted_rows(raw_df, "row_id", "load_date")
    assert get_data_file_mtimes(tmp_path / "load_date=2020-01-01") == committed_mtimes


def test_merge_is_atomic_and_safe_to_retry(spark, tmp_path, monkeypatch):
    table = loading.publish_current_players(
        players(spark, [{"age": "20"}] * 3), str(tmp_path)
    )
    update_rows = [
        ("1", "200001", None),
        ("2", "190001", "31"),
        ("4", "190001", "32"),
        ("4", "190001", "33"),
        ("x", "", "34"),
    ]
    updates_df = make_raw_table(
        spark,
        "player_updates",
        [dict(zip(("id", "update_version", "age"), row)) for row in update_rows],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_commit_failure(patch, after=0)
        loading.merge_updates(table, updates_df)
    assert collect_sorted_rows(table.read(), "age") == [(20,)] * 3

    loading.merge_updates(table, updates_df)
    merged_rows = collect_sorted_rows(table.read(), "id", "age", "outcome")
    assert merged_rows == [
        ("1", None, "updated"),
        ("2", 20, "kept"),
        ("3", 20, "kept"),
        ("4", 33, "inserted"),
    ]
    loading.merge_updates(table, updates_df)
    assert collect_sorted_rows(table.read(), "id", "age") == [
        row[:2] for row in merged_rows
    ]


def test_accepted_rows_are_cleaned_and_quarantined_rows_stay_raw(spark, tmp_path):
    raw_df = players(
        spark,
        [
            {"age": " 20", "pac": "x"},
            {"age": " 2", "pac": "x"},
            {"id": "?"},
            {"update_version": None},
        ],
    )
    accepted_df, quarantined_df = write_accepted_and_quarantined(
        raw_df, str(tmp_path / "load{1}"), max_rejected=1
    )
    assert collect_sorted_rows(
        accepted_df, "row_id", "age", "pac", "rejected_count"
    ) == [(1, 20, None, 1)]
    assert (
        collect_sorted_rows(quarantined_df, *raw_df.columns)
        == collect_sorted_rows(raw_df)[1:]
    )
    assert collect_sorted_rows(quarantined_df, "row_id", "status") == [
        (2, "too_dirty"),
        (3, "no_id"),
        (4, "no_version"),
    ]


def test_quarantine_replay_requires_strict_majority_and_is_idempotent(spark, tmp_path):
    majority_url = "http://example.com/1"
    tied_url = "http://example.com/2"
    scraped_at = utc(2020, 7, 1, 23, 59)
    valid_rows = [
        {"id": player_id, "profile_url": url, "scraped_at": scraped_at}
        for player_id, url in zip("77878", [majority_url] * 3 + [tied_url] * 2)
    ]
    invalid_rows = [
        {
            "id": "?",
            "profile_url": majority_url,
            "update_version": "?",
            "scraped_at": utc(2020, 7, 1),
            "age": " 20",
            "pac": "x",
        },
        {"id": None, "profile_url": tied_url},
        {
            "id": None,
            "profile_url": majority_url,
            "update_version": None,
            "scraped_at": utc(2020, 7, 2),
        },
        {"id": None, "profile_url": majority_url, "age": "x", "pac": "x"},
        {
            "id": "7",
            "profile_url": tied_url,
            "update_version": None,
            "scraped_at": scraped_at,
        },
        {"id": None},
    ]
    raw_df = players(spark, valid_rows + invalid_rows)
    path = str(tmp_path / "load")
    write_accepted_and_quarantined(raw_df, path)
    original_mtimes = get_data_file_mtimes(f"{path}/destination=accepted")
    for _ in range(2):
        accepted_df, quarantined_df = release_recoverable_rows(
            spark, path, max_rejected=1
        )
        assert (
            accepted_df.count() == 7
            and original_mtimes.items() <= get_data_file_mtimes(path).items()
        )
        released_rows = collect_sorted_rows(
            accepted_df.filter("status = 'released'"),
            "row_id",
            "id",
            "update_version",
            "age",
        )
        assert released_rows == [(6, "7", "200001", 20), (10, "7", "200001", None)]
        statuses = collect_sorted_rows(quarantined_df, "row_id", "status")
        assert statuses == [
            (7, "no_id"),
            (8, "no_version"),
            (9, "too_dirty"),
            (11, "no_id"),
        ]
        assert collect_sorted_rows(
            quarantined_df, *raw_df.columns
        ) == collect_sorted_rows(raw_df.filter("row_id IN (7, 8, 9, 11)"))
    with pytest.raises(FileExistsError):
        write_accepted_and_quarantined(raw_df, path)


def test_quality_gate_allows_up_to_20_percent_rejected_per_column(spark, tmp_path):
    ages_by_day = {1: ["20"] * 4 + ["x"], 2: ["20"] * 3 + ["x"]}
    raw_df = players(
        spark,
        [
            {"load_date": date(2020, 1, day), "age": age}
            for day in ages_by_day
            for age in ages_by_day[day]
        ],
    )
    report_df = publish_passing_deliveries(raw_df, str(tmp_path / "out"))
    assert collect_sorted_rows(report_df, "row_count", "passed", "published_rows") == [
        (4, False, 0),
        (5, True, 5),
    ]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out")), "age") == [
        (None,),
        *[(20,)] * 4,
    ]


def test_materialize_uses_checkpoint_dir_and_drop_rejects_other_dataframes(
    spark, tmp_path
):
    spark = spark.newSession()
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        spark.conf.set("spark.checkpoint.dir", str(tmp_path))
    materialized_df = materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    with pytest.raises(ValueError):
        drop_materialized(spark.read.parquet(*materialized_df.inputFiles()))
    assert get_data_file_mtimes(tmp_path)
    drop_materialized(materialized_df)
    assert tmp_path.exists() and not get_data_file_mtimes(tmp_path)


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    # Stub a cluster session with no checkpoint directory.
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_scratch_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
