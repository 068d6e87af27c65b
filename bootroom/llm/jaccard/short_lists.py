"""Generate candidate pairs from the short posting lists of an inverted index of segment signatures.

A signature is *rare* if it occurs in at most ``SHORT_LIST`` sets; most occur in only one. If a set has
more rare signatures than its mismatch budget (``reach``), allocating one unit to each is sufficient.
Its candidates are then the few sets that match on all but at most ``reach`` of those signatures.
Sets with too few rare signatures are flagged as ``crowded`` and returned separately.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from bootroom.llm.arrays import concat_ranges, row_indices, run_offsets
from bootroom.llm.batches import Columns, map_chunks, map_partitions
from bootroom.llm.jaccard.packed import PackedShuffle
from bootroom.llm.jaccard.segments import Banding, compute_signatures
from bootroom.operators.skew import shuffle_parallelism
from bootroom.sources.scratch import materialize

SHORT_LIST = 8

_SHINGLES_PER_TASK = 750_000
_POSTING_DTYPES = {"signature": np.int64, "doc_id": np.int64, "band": np.int8}
_MATCH_DTYPES = {
    "doc_id": np.int64,
    "band": np.int8,
    "other_xor_id": np.int64,
    "subsets": np.int32,
}

Records = Mapping[str, np.ndarray]


def _build_postings(banding: Banding, chunk: pa.RecordBatch) -> Records:
    """Build postings for a chunk's non-empty segments.

    Each signature is capped at ``SHORT_LIST + 1`` postings, enough to show that it is not rare.
    """
    placed = banding.place(chunk)
    starts = run_offsets(placed.visits, placed.segments)[:-1]
    entries = placed.visits[starts]
    keys = compute_signatures(
        np.add.reduceat(placed.shingles, starts),
        placed.bands[entries],
        placed.segments[starts],
    )
    order = keys.argsort()
    max_postings = SHORT_LIST + 1
    sorted_keys = keys[order]
    keep = np.delete(
        np.arange(len(keys)),
        order[max_postings:][sorted_keys[max_postings:] == sorted_keys[:-max_postings]],
    )
    return {
        "signature": keys[keep],
        "doc_id": placed.doc_ids[entries[keep]],
        "band": placed.bands[entries[keep]],
    }


def _sum_matches(matches: Records) -> Records:
    keys = ["doc_id", "band", "other_xor_id"]
    totals = (
        pa.table(matches)
        .group_by(keys, use_threads=False)
        .aggregate([("subsets", "sum")])
    )
    return {
        name.removesuffix("_sum"): totals[name].to_numpy()
        for name in totals.column_names
    }


def _count_matches(postings: Records) -> Records:
    """Count shared rare signatures per pair of sets and band. A self-pair counts all the set's rare signatures."""
    order = postings["signature"].argsort()
    lengths = np.diff(run_offsets(postings["signature"][order]))
    lengths = np.repeat(lengths, lengths)
    singletons = order[lengths == 1]
    shared = order[(lengths > 1) & (lengths <= SHORT_LIST)]
    shared = shared[
        np.lexsort((postings["doc_id"][shared], postings["signature"][shared]))
    ]
    shared = shared[
        run_offsets(postings["signature"][shared], postings["doc_id"][shared])[:-1]
    ]
    offsets = run_offsets(postings["signature"][shared])
    list_indices = row_indices(offsets)
    list_sizes = np.diff(offsets)[list_indices]
    left = np.concatenate([singletons, np.repeat(shared, list_sizes)])
    right = np.concatenate(
        [singletons, shared[concat_ranges(offsets[list_indices], list_sizes)]]
    )
    return _sum_matches(
        {
            "doc_id": postings["doc_id"][left],
            "band": postings["band"][left],
            "other_xor_id": postings["doc_id"][left] ^ postings["doc_id"][right],
            "subsets": np.ones(len(left), np.int32),
        }
    )


def _aggregate_matches(matches: Records) -> Iterator[Columns]:
    totals = _sum_matches(matches)
    yield {**totals, "other_id": totals["doc_id"] ^ totals["other_xor_id"]}


def find_short_list_candidates(
    texts: DataFrame, sets: DataFrame, banding: Banding
) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs ``(doc_id, other_id)`` and the rows of ``sets`` with too few rare signatures.

    Candidates are generated only for sets with enough rare signatures. ``sets`` holds the ``n_shingles``,
    ``band``, ``home_reach`` and ``guest_reach`` of each row in ``texts``.
    """
    n_shingles = sets.agg(F.sum("n_shingles")).first()[0] or 0
    n_tasks = max(
        shuffle_parallelism(sets.sparkSession), n_shingles // _SHINGLES_PER_TASK
    )
    by_signature = PackedShuffle(_POSTING_DTYPES, "signature", n_tasks)
    by_doc = PackedShuffle(_MATCH_DTYPES, "doc_id", n_tasks)
    postings = map_chunks(
        texts,
        lambda chunk: by_signature.pack(_build_postings(banding, chunk)),
        by_signature.schema,
    )
    partial_counts = map_partitions(
        by_signature.send(postings),
        lambda batches: [by_doc.pack(_count_matches(by_signature.unpack(batches)))],
        by_doc.schema,
    )
    match_counts = map_partitions(
        by_doc.send(partial_counts),
        lambda batches: _aggregate_matches(by_doc.unpack(batches)),
        "doc_id BIGINT, band INT, other_id BIGINT, subsets BIGINT",
    )
    doc_bands = sets.selectExpr(
        "doc_id", "stack(2, band, home_reach, band - 1, guest_reach) AS (band, reach)"
    )
    # Each (doc_id, band) matches fewer than SHORT_LIST other sets per segment, so set size bounds collect_list.
    classified = (
        match_counts.unionByName(
            doc_bands.filter("reach >= 0"), allowMissingColumns=True
        )
        .groupBy("doc_id", "band")
        .agg(
            expr("max(if(other_id = doc_id, subsets, 0)) - max(reach) AS needed"),
            expr(
                "collect_list(if(other_id != doc_id, struct(other_id, subsets), NULL)) AS met"
            ),
        )
        .selectExpr(
            "doc_id",
            "needed <= 0 AS crowded",
            "filter(met, m -> needed > 0 AND m.subsets >= needed) AS met",
        )
    )
    classified = materialize(classified.filter("crowded OR size(met) > 0"), "settled")
    unresolved = materialize(
        sets.join(classified.filter("crowded"), "doc_id", "left_semi"), "crowded"
    )
    candidates = classified.join(unresolved, "doc_id", "left_anti").selectExpr(
        "doc_id", "explode(met.other_id) AS other_id"
    )
    return candidates, unresolved
