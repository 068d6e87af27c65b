import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from bootroom.llm import batches
from bootroom.llm.jaccard import (
    allocation,
    drop_near_duplicates,
    join,
    near_duplicate_groups,
    short_lists,
)
from bootroom.llm.jaccard.segments import Banding
from bootroom.llm.queries import near_duplicates
from bootroom.operators import skew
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


def brute_force_jaccard(texts_by_id, percent=75, width=5):
    """Compute the expected ``near_duplicate_groups`` rows for a mapping of document IDs to texts."""
    shingle_sets = {
        doc_id: shingles(text, width) for doc_id, text in sorted(texts_by_id.items())
    }
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    roots = {doc_id: doc_id for doc_id in shingle_sets}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    return [
        (doc_id, len(doc_shingles), roots[doc_id], degrees[doc_id])
        for doc_id, doc_shingles in shingle_sets.items()
    ]


def make_mixed_corpus(seed):
    rng = random.Random(seed)
    texts = []
    for length in (9, 20, 33, 36, 66, 70, 130, 140, 260, 1030):
        base = random_words(rng, length)
        texts += [
            base,
            base[: length * 4 // 5],
            base + random_words(rng, length // 4),
            apply_random_edits(rng, base, 1 + length // 40),
        ]
    cluster_base = random_words(rng, 128)
    shared_passage = random_words(rng, 60)
    texts += [
        apply_random_edits(rng, cluster_base, rng.randrange(6)) for _ in range(150)
    ]
    texts += [shared_passage + random_words(rng, rng.randrange(40)) for _ in range(60)]
    texts += [rng.choices("ab", k=rng.randrange(1, 40)) for _ in range(120)]
    chain_words = random_words(rng, 400)
    texts += [chain_words[start : start + 100] for start in range(0, 300, 10)]
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("percent", "width"), [(75, 5), (55, 2), (100, 5)])
def test_groups_and_link_counts_match_brute_force(spark, percent, width):
    texts = make_mixed_corpus(percent)
    groups = near_duplicate_groups(documents(spark, texts), percent, width)
    assert collect_sorted_rows(groups) == brute_force_jaccard(
        dict(enumerate(texts)), percent, width
    )


def test_matches_brute_force_with_small_blocks_merge_joins_and_no_short_lists(
    spark, monkeypatch
):
    monkeypatch.setattr(short_lists, "SHORT_LIST", 0)
    monkeypatch.setattr(allocation, "BLOCK_BYTES", 2048)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(batches, "CHUNK_BYTES", 4096)
    texts = make_mixed_corpus(1)
    assert collect_sorted_rows(
        near_duplicate_groups(documents(spark, texts))
    ) == brute_force_jaccard(dict(enumerate(texts)))


def test_matches_brute_force_on_sample_corpus(spark, data_dir):
    texts_by_id = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
        )
    )
    assert collect_sorted_rows(near_duplicates(spark, data_dir)) == brute_force_jaccard(
        texts_by_id
    )


def test_threshold_is_inclusive(spark):
    words = random_words(random.Random(0), 44)
    texts = [" ".join(words[:length]) for length in (44, 34, 26)]
    assert collect_sorted_rows(near_duplicate_groups(documents(spark, texts))) == [
        (0, 40, 0, 1),
        (1, 30, 0, 1),
        (2, 22, 2, 0),
    ]


@pytest.mark.parametrize("percent", [51, 75, 90, 100])
def test_distance_bounds_cover_all_compatible_set_sizes(percent):
    banding = Banding(percent, 5)
    sizes = np.arange(300)
    bands = banding.home(sizes)
    same_band_bound = banding.home_reach(sizes)
    cross_band_bound = banding.guest_reach(sizes)
    assert (banding.segment_count(bands) > same_band_bound).all()
    for large in range(1, 300):
        for small in range(-(-percent * large // 100), large + 1):
            distance = (
                small + large - 2 * -(-percent * (small + large) // (100 + percent))
            )
            assert bands[large] - bands[small] in (0, 1)
            assert distance <= same_band_bound[small]
            assert (
                distance
                <= (
                    same_band_bound
                    if bands[large] == bands[small]
                    else cross_band_bound
                )[large]
            )


def test_exact_duplicates_and_shared_passage_generate_no_candidates(spark, monkeypatch):
    rng, candidate_counts = random.Random(0), []
    shared_passage = random_words(rng, 60)
    duplicate_text = " ".join(random_words(rng, 80))
    texts = [" ".join(shared_passage + random_words(rng, 100)) for _ in range(400)] + [
        duplicate_text
    ] * 200
    original_verify = join.verify
    monkeypatch.setattr(
        join,
        "verify",
        lambda candidates, banding: candidate_counts.append(candidates.count())
        or original_verify(candidates, banding),
    )
    groups = collect_sorted_rows(
        near_duplicate_groups(documents(spark, texts)), "component_id", "n_links"
    )
    assert groups == [(doc_id, 0) for doc_id in range(400)] + [(400, 199)] * 200
    assert candidate_counts == [0]


def test_handles_null_and_duplicate_ids_and_clashing_columns(spark):
    text, other_text = (
        " ".join(random_words(random.Random(seed), 50)) for seed in (1, 2)
    )
    rows = [
        (None, text),
        (-5, text),
        (-5, text),
        (-5, "short"),
        (2, text + " more"),
        (3, other_text),
        (3, other_text),
        (4, None),
    ]
    docs = with_clashing_columns(
        make_df(spark, DOCS_SCHEMA, rows),
        "component_id",
        "text_hash",
        "row",
        "rank",
        "stays",
    )
    assert collect_sorted_rows(near_duplicate_groups(docs)) == [
        (-5, 46, -5, 1),
        (2, 47, -5, 1),
        (3, 46, 3, 0),
        (4, 0, 4, 0),
    ]
    deduplicated = drop_near_duplicates(docs.select(docs.columns[::-1]))
    assert deduplicated.columns == docs.columns[::-1]
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == [
        (None, text),
        (-5, text),
        (3, other_text),
        (4, None),
    ]


def test_handles_very_long_texts(spark):
    rng = random.Random(0)
    base = random_words(rng, 250_000)
    texts = [
        " ".join(words)
        for words in (
            base,
            apply_random_edits(rng, base, 50),
            base[:150_000] + random_words(rng, 100_000),
        )
    ]
    assert collect_sorted_rows(
        near_duplicate_groups(documents(spark, texts)), "doc_id", "component_id"
    ) == [(0, 0), (1, 0), (2, 2)]


def test_handles_empty_input_and_rejects_out_of_range_threshold(spark):
    assert collect_sorted_rows(near_duplicate_groups(documents(spark, []))) == []
    with pytest.raises(ValueError):
        near_duplicate_groups(documents(spark, []), 50)
