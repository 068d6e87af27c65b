import random

import pytest
from pyspark.errors import AnalysisException

from bootroom.llm.__main__ import main
from bootroom.llm.sharding import (
    SHARD_BYTES,
    _bucket_address,
    build_directory,
    read_shards,
    write_shards,
)
from bootroom.operators import skew
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    with_clashing_columns,
)
from tests.support import make_df, collect_sorted_rows


def split_one_bit_at_a_time(rows, limit, shard=1):
    depth = shard.bit_length() - 1
    total_bytes = sum(size for _, size in rows)
    if total_bytes <= limit or len({address for address, _ in rows}) == 1:
        return (
            [(shard, depth, len(rows), total_bytes, total_bytes > limit)]
            if rows
            else []
        )
    rows_by_child = {
        child: [row for row in rows if row[0] >> (61 - depth) == child]
        for child in (2 * shard, 2 * shard + 1)
    }
    return [
        leaf
        for child, child_rows in rows_by_child.items()
        for leaf in split_one_bit_at_a_time(child_rows, limit, child)
    ]


def make_skewed_texts(count):
    rng = random.Random(0)
    return ["é" * int(rng.paretovariate(1) * 10) for _ in range(count)]


@pytest.mark.parametrize("limit", [100, 5000, 10**9])
def test_directory_matches_recursive_bucket_splitting(spark, limit):
    docs = documents(spark, make_skewed_texts(600) + EDGE_CASE_TEXTS)
    rows = collect_sorted_rows(
        docs.select(_bucket_address(), "text").toDF("address", "text")
    )
    rows = [(address, len((text or "").encode())) for address, text in rows]
    assert collect_sorted_rows(build_directory(docs, limit).shards) == sorted(
        split_one_bit_at_a_time(rows, limit)
    )


@pytest.mark.parametrize("broadcast_rows", [10**6, -1])
def test_writes_each_row_once_with_one_file_per_shard(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    rows = [
        *enumerate(make_skewed_texts(200)),
        *((None, f"no {i}") for i in range(100)),
        (7, None),
        *[(-1, "x" * 900)] * 3,
    ]
    docs = with_clashing_columns(
        make_df(spark, DOCS_SCHEMA, rows), "Shard", "slot", "row", "address"
    )
    directory = write_shards(docs, str(tmp_path / "out"), 2000)
    stored = read_shards(spark, str(tmp_path / "out"))
    assert collect_sorted_rows(stored.select("row.*")) == collect_sorted_rows(docs)
    sizes_by_shard = stored.selectExpr(
        "shard", "1 AS n", "coalesce(octet_length(row.text), 0) AS size"
    ).groupBy("shard")
    assert collect_sorted_rows(sizes_by_shard.sum("n", "size")) == collect_sorted_rows(
        directory, "shard", "n_docs", "n_bytes"
    )
    assert len(list((tmp_path / "out/data").glob("*/*.parquet"))) == directory.count()
    oversized_shard_rows = (
        stored.join(directory.filter("oversized"), "shard")
        .select("shard", "row")
        .distinct()
    )
    assert (
        oversized_shard_rows.count() == directory.filter("n_bytes > 2000").count() > 0
    )
    with pytest.raises(AnalysisException):
        write_shards(docs, str(tmp_path / "out"), 2000)


@pytest.mark.parametrize("broadcast_rows", [10**6, -1])
def test_duplicates_exceeding_size_limit_are_distributed_across_shards(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    docs = make_df(
        spark,
        DOCS_SCHEMA,
        [
            *enumerate(["x" * 50] * 400),
            *[(None, "y" * 50)] * 200,
            *[(-1, "z" * 50)] * 3,
        ],
    )
    directory = write_shards(docs, str(tmp_path / "out"), 2000)
    stored = read_shards(spark, str(tmp_path / "out"))
    assert collect_sorted_rows(stored.select("row.*")) == collect_sorted_rows(docs)
    assert collect_sorted_rows(stored.groupBy("shard").count()) == collect_sorted_rows(
        directory, "shard", "n_docs"
    )
    assert directory.filter("oversized OR n_bytes > 2000").isEmpty()
    assert stored.filter("row.doc_id = -1").select("shard").distinct().count() == 1


def test_adding_documents_only_splits_existing_shards(spark):
    before, after = (
        {
            shard
            for shard, in collect_sorted_rows(
                build_directory(documents(spark, ["x" * 50] * count), 2000).shards,
                "shard",
            )
        }
        for count in (600, 700)
    )
    assert before & after and before != after
    assert all(any(shard >> shift in before for shift in range(4)) for shard in after)


def test_handles_empty_input(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "out")).isEmpty()
    assert read_shards(spark, str(tmp_path / "out")).isEmpty()


def test_cli_shards_sample_corpus(spark, data_root, tmp_path):
    main(["document_shards", f"{data_root}/sf0.1", str(tmp_path / "out")])
    assignments = spark.read.parquet(str(tmp_path / "out"))
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    assert collect_sorted_rows(assignments, "doc_id", "n_bytes") == collect_sorted_rows(
        docs.selectExpr("doc_id", "octet_length(text)")
    )
    shard_sizes = dict(
        collect_sorted_rows(assignments.groupBy("prefix").sum("n_bytes"))
    )
    assert (
        len(shard_sizes) > 1
        and max(shard_sizes.values()) <= SHARD_BYTES
        and sum(0.5 ** len(prefix) for prefix in shard_sizes) == 1
    )
