import random

import pytest

from bootroom.llm.decontamination import (
    build_contamination_report,
    drop_contaminated,
    find_benchmark_matches,
)
from bootroom.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
    shingles,
    with_clashing_columns,
)
from tests.support import make_df, collect_sorted_rows

ITEMS_SCHEMA = "item_id BIGINT, text STRING"
MATCH_COLUMNS = ("doc_id", "item_id", "shared_shingles", "item_shingles")


def brute_force_matches(docs, items, percent=75):
    shingled_items = [(item_id, shingles(text)) for item_id, text in items]
    return sorted(
        (doc_id, item_id, len(item_shingles & doc_shingles), len(item_shingles))
        for doc_id, doc_shingles in ((doc_id, shingles(text)) for doc_id, text in docs)
        for item_id, item_shingles in shingled_items
        if item_shingles
        and 100 * len(item_shingles & doc_shingles) >= percent * len(item_shingles)
    )


@pytest.mark.parametrize(
    ("percent", "block_bytes"), [(75, 1 << 24), (40, 8000), (100, 1 << 24)]
)
def test_matches_brute_force_on_verbatim_edited_and_split_items(
    spark, percent, block_bytes
):
    rng = random.Random(percent)
    items = [
        random_words(rng, length)
        for length in (5, 6, 8, 13, 20, 21, 37, 60, 130, 700)
        for _ in range(2)
    ]
    texts = []
    for item in items:
        middle = len(item) // 2
        for variant in (
            item,
            apply_random_edits(rng, item, 1 + len(item) // 25),
            item[:middle] + random_words(rng, 900) + item[middle:],
        ):
            texts.append(
                " ".join(
                    random_words(rng, rng.randrange(3000))
                    + variant
                    + random_words(rng, rng.randrange(50))
                ).upper()
            )
    texts += [" ".join(random_words(rng, 300_000) + items[6]), *EDGE_CASE_TEXTS]
    items = list(enumerate([*map(" ".join, items), *EDGE_CASE_TEXTS]))
    matches = find_benchmark_matches(
        documents(spark, texts),
        make_df(spark, ITEMS_SCHEMA, items),
        percent,
        block_bytes=block_bytes,
    )
    assert collect_sorted_rows(matches, *MATCH_COLUMNS) == brute_force_matches(
        enumerate(texts), items, percent
    )


def test_matches_brute_force_on_sample_corpus(spark, data_dir):
    docs = collect_sorted_rows(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    expected = brute_force_matches(
        docs, collect_sorted_rows(spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    )
    report = benchmark_contamination(spark, data_dir).collect()
    assert len(report) == len(docs) and expected
    assert sorted(
        (row.doc_id, item_id) for row in report for item_id in row.item_ids
    ) == [match[:2] for match in expected]
    assert all(
        row.contaminated == bool(row.item_ids) == (row.max_containment >= 0.75)
        for row in report
    )


def test_handles_nulls_duplicates_and_clashing_columns(spark):
    item_text = "a b c d e f g h"
    rows = [
        (None, item_text),
        (None, "clean"),
        *[(1, "x a b c d e f g")] * 2,
        (2, "a b c d e f"),
        (3, None),
    ]
    docs = with_clashing_columns(
        make_df(spark, DOCS_SCHEMA, rows), "item_id", "containment"
    )
    items = with_clashing_columns(
        make_df(
            spark,
            ITEMS_SCHEMA,
            [(7, item_text), (7, item_text), (None, item_text), (8, None)],
        ),
        "doc_id",
    )
    matches = find_benchmark_matches(docs, items)
    assert collect_sorted_rows(matches, *MATCH_COLUMNS) == [
        (None, None, 4, 4),
        (None, 7, 4, 4),
        (1, None, 3, 4),
        (1, 7, 3, 4),
    ]
    expected_report = [
        (None, True, 1.0, [7]),
        (1, True, 0.75, [7]),
        (2, False, 0.0, []),
        (3, False, 0.0, []),
    ]
    assert (
        collect_sorted_rows(build_contamination_report(docs, matches))
        == expected_report
    )
    assert collect_sorted_rows(drop_contaminated(docs, items), "doc_id", "text") == [
        (None, "clean"),
        (2, "a b c d e f"),
        (3, None),
    ]


def test_handles_empty_inputs(spark):
    assert find_benchmark_matches(
        documents(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, "a b c d e")])
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, ["a b c d e"]), make_df(spark, ITEMS_SCHEMA, [])
        ).count()
        == 1
    )
