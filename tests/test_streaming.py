"""Tests that streaming jobs produce consistent results across micro-batches, restarts and batch replays."""

import os
import time
from datetime import date
from pathlib import Path

import pytest
from pyarrow import parquet

from bootroom.sources.published import PublishedTable
from bootroom.sources.tables import stream_table
from bootroom.streaming import ingest, monitoring
from tests.support import (
    get_executed_plan,
    players,
    make_raw_table,
    collect_sorted_rows,
    settings,
    utc,
)


def message(*values):
    return dict(
        zip(
            ("update_id", "id", "update_version", "scraped_at", "overall_rating"),
            values,
        )
    )


LATEST_MESSAGE = message(1, "7", "200002", utc(2023, 8, 2), "80")
MESSAGE_BATCHES = [
    [LATEST_MESSAGE, message(2, "8", "200001", None, "x")],
    [LATEST_MESSAGE] * 3
    + [
        message(3, "7", "200001", utc(2023, 9, 1), "74"),
        message(4, "?", "200001", None, "1"),
    ],
    [
        LATEST_MESSAGE,
        message(5, "7", "200002", None, "65"),
        message(6, "8", "200001", utc(2001, 1, 1, 23, 59), "y"),
    ],
]


@pytest.fixture
def run_waves(spark, tmp_path):
    """Run a job once per message batch, simulating a crash before the second batch commits so it is replayed."""

    def run(job):
        landing_dir = str(tmp_path / "landing")
        checkpoint = tmp_path / "checkpoint"
        with settings(
            spark,
            {
                "spark.sql.shuffle.partitions": "2",
                "spark.sql.session.timeZone": "Asia/Tokyo",
            },
        ):
            for batch_id, batch in enumerate(MESSAGE_BATCHES):
                make_raw_table(spark, "player_updates", batch).write.mode(
                    "append"
                ).parquet(landing_dir)
                job(
                    stream_table(spark, landing_dir, "player_updates"), str(checkpoint)
                ).awaitTermination()
                if batch_id == 1:
                    for commit_file in (checkpoint / "commits").glob("*1*"):
                        commit_file.unlink()

    return run


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


def test_cleans_each_row_exactly_once(spark, run_waves, path):
    run_waves(lambda raw_df, checkpoint: ingest.clean_stream(raw_df, path, checkpoint))
    stored_rows = collect_sorted_rows(
        spark.read.parquet(path), "update_id", "overall_rating"
    )
    assert stored_rows == [
        *[(1, 80)] * 5,
        (2, None),
        (3, 74),
        (4, 1),
        (5, 65),
        (6, None),
    ]


def test_ingests_file_with_old_modification_time(spark, tmp_path, path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for index, mtime in enumerate([time.time(), time.time() - 365 * 86_400]):
        parquet.write_table(
            make_raw_table(spark, "player_updates", [LATEST_MESSAGE]).toArrow(),
            landing_dir / f"{index}.parquet",
        )
        os.utime(landing_dir / f"{index}.parquet", (mtime, mtime))
        raw_df = stream_table(spark, str(landing_dir), "player_updates")
        ingest.clean_stream(
            raw_df, path, str(tmp_path / "checkpoint")
        ).awaitTermination()
    assert spark.read.parquet(path).count() == 2


def test_deduplicates_messages_across_batches(spark, run_waves, path):
    run_waves(
        lambda raw_df, checkpoint: ingest.store_deduplicated_updates(
            raw_df, path, checkpoint
        )
    )
    assert collect_sorted_rows(spark.read.parquet(path), "update_id") == [
        (update_id,) for update_id in range(1, 7)
    ]


def test_keeps_one_state_row_per_update_id_and_preserves_session_conf(
    spark, tmp_path, path
):
    landing_dir = str(tmp_path / "landing")
    messages = [{**LATEST_MESSAGE, "update_id": index % 50} for index in range(400)]
    make_raw_table(spark, "player_updates", messages).repartition(4).write.parquet(
        landing_dir
    )
    conf_before = spark.conf.getAll
    raw_df = stream_table(spark, landing_dir, "player_updates")
    query = ingest.store_deduplicated_updates(
        raw_df, path, str(tmp_path / "checkpoint"), state_partitions=3
    )
    assert spark.conf.getAll == conf_before
    query.awaitTermination()
    state_operators = query.lastProgress.stateOperators
    assert [
        (operator.numShufflePartitions, operator.numRowsTotal)
        for operator in state_operators
    ] == [(3, 50)]
    assert all(
        "rocksdbPutCount" in operator.customMetrics for operator in state_operators
    )


def test_stale_messages_do_not_overwrite_newer_ones(spark, run_waves, path):
    live_players = ingest.LivePlayers(spark, path)
    run_waves(live_players.follow)
    assert collect_sorted_rows(live_players.read(), "id", "update_id") == [
        ("7", 1),
        ("8", 6),
    ]


def make_updates(spark, num_players, update_id):
    """Return a DataFrame with one update for each of `num_players` players."""
    return spark.range(num_players).selectExpr(
        f"{update_id}L AS update_id",
        "string(id) AS id",
        "'200001' AS update_version",
        "timestamp(NULL) AS scraped_at",
    )


def count_written_rows(path):
    return sum(
        parquet.read_metadata(file).num_rows for file in Path(path).rglob("*.parquet")
    )


def test_upsert_writes_only_updated_players(spark, path):
    live_players = ingest.LivePlayers(spark, path, max_writes=3)
    live_players.upsert(make_updates(spark, 100_000, update_id=1))
    live_players.compact()
    count_before = count_written_rows(path)
    live_players.upsert(make_updates(spark, 100, update_id=3))
    assert count_written_rows(path) == count_before + 100
    live_players.upsert(make_updates(spark, 100, update_id=2))
    live_players.upsert(make_updates(spark, 50, update_id=4))
    assert count_written_rows(
        path
    ) == count_before + 350 and live_players.table.partition_values() == [
        "base",
        "recent",
    ]
    assert collect_sorted_rows(live_players.read().groupBy("update_id").count()) == [
        (1, 99_900),
        (3, 50),
        (4, 50),
    ]


def test_counts_late_rows_by_utc_event_date(spark, run_waves, path):
    table = PublishedTable(spark, path)
    run_waves(
        lambda raw_df, checkpoint: monitoring.count_daily_quality(
            raw_df, table, checkpoint
        )
    )
    assert table.read().count() == 3 * 12
    assert collect_sorted_rows(
        table.read().filter("column_name = 'overall_rating'").drop("column_name")
    ) == [
        (date(2001, 1, 1), 0, 1, 0),
        (date(2023, 8, 2), 0, 0, 5),
        (date(2023, 9, 1), 0, 0, 1),
    ]


def test_raises_each_alert_exactly_once(spark, run_waves, path):
    history = [
        {"id": "7", "overall_rating": "70"},
        {"id": "7", "update_version": "210001", "overall_rating": "?"},
    ]
    ratings_df = monitoring.stored_ratings(players(spark, history))
    run_waves(
        lambda raw_df, checkpoint: monitoring.raise_rating_alerts(
            raw_df, ratings_df, path, checkpoint
        )
    )
    alerts_df = monitoring.read_alerts(spark, path)
    assert collect_sorted_rows(
        alerts_df, "update_id", "stored_rating", "rating_change"
    ) == [(1, 70, 10), (5, 70, -5)]


def test_batch_prunes_alert_partitions_by_id_range(spark, tmp_path, path):
    ratings_df = monitoring.stored_ratings(
        players(spark, [{"id": "7", "overall_rating": "1"}])
    )
    landing_dir = f"{tmp_path}/in"
    for update_id in (1, 5 * monitoring.MESSAGES_PER_FOLDER):
        # Corrupt the existing alert files so the batch fails if it reads them.
        for file in Path(path).rglob("*.parquet"):
            file.write_bytes(b"not a table")
        make_raw_table(
            spark, "player_updates", [{**LATEST_MESSAGE, "update_id": update_id}]
        ).write.mode("append").parquet(landing_dir)
        raw_df = stream_table(spark, landing_dir, "player_updates")
        monitoring.raise_rating_alerts(
            raw_df, ratings_df, path, f"{tmp_path}/checkpoint"
        ).awaitTermination()
    assert count_written_rows(f"{path}/id_range=5") == 1


def test_join_does_not_shuffle_stored_ratings(spark):
    ratings_df = monitoring.stored_ratings(players(spark, [{"overall_rating": "70"}]))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(
            monitoring.detect_rating_jumps(
                make_updates(spark, 9, 1).selectExpr("*", "80 AS overall_rating"),
                ratings_df,
            )
        )
    plan_above_scan = plan.partition("FileScan")[0].rpartition("Sort [")[2]
    assert "Bucketed: true" in plan and "Exchange" not in plan_above_scan
