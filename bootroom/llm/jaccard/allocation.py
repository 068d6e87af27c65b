"""Candidate generation for dense sets, using deletion neighbourhoods, cost-based allocation and blocking.

A set is *dense* if it cannot allocate all its units to short posting lists. ``short_lists`` finds all
candidates for every other set, so only pairs of two dense sets remain, and only dense sets are indexed
here. They occur in clusters of thousands, so their candidate pairs are never enumerated: sets that probe
the same posting lists are grouped into blocks, and the candidates are pairs of blocks.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from bootroom.llm.arrays import lengths_to_offsets, concat_ranges, row_indices
from bootroom.llm.batches import Columns, map_chunks
from bootroom.llm.jaccard.segments import Banding, compute_signatures
from bootroom.operators.skew import (
    broadcast_if_small,
    join_lookup,
    with_group_aggregates,
    shuffle_parallelism,
)
from bootroom.sources.scratch import drop_materialized, materialize

BLOCK_BYTES = 1 << 20
BLOCK_SETS = 1024

_MAX_SPLIT_DEPTH = 12


def _build_index_entries(banding: Banding, chunk: pa.RecordBatch) -> Columns:
    """Build an entry for every segment subset, including empty ones, and for each of its one-deletion variants."""
    segmented = banding.place(chunk)
    segment_counts = banding.segment_count(segmented.bands)
    slot_offsets = lengths_to_offsets(segment_counts)
    slots = slot_offsets[segmented.visits] + segmented.segments
    sums = np.zeros(slot_offsets[-1], np.uint64)
    np.add.at(sums, slots, segmented.shingles)

    sizes = np.bincount(segmented.visits, minlength=len(segment_counts))
    max_distances = np.where(
        banding.home(sizes) == segmented.bands,
        banding.home_reach(sizes),
        banding.guest_reach(sizes),
    )
    assignment_ids = np.concatenate([row_indices(slot_offsets), segmented.visits])
    segments = np.concatenate([concat_ranges(0, segment_counts), segmented.segments])
    return {
        "signature": compute_signatures(
            np.concatenate([sums, sums[slots] - segmented.shingles]),
            segmented.bands[assignment_ids],
            segments,
        ),
        "is_deletion": np.arange(len(assignment_ids)) >= len(sums),
        "doc_id": segmented.doc_ids[assignment_ids],
        "band": segmented.bands[assignment_ids],
        "segment": segments,
        "spare_units": (2 * segment_counts - max_distances - 1)[assignment_ids],
    }


def _build_index(texts: DataFrame, banding: Banding) -> DataFrame:
    """Build an inverted index of the entries that match at least one other entry.

    Each entry carries the lengths of its signature's two posting lists and their minimum ``doc_id``.
    """
    schema = "signature BIGINT, is_deletion BOOLEAN, doc_id BIGINT, band INT, segment INT, spare_units INT"
    entries = materialize(
        map_chunks(texts, lambda chunk: _build_index_entries(banding, chunk), schema),
        "entries",
    )
    aggregates = {
        "n_subsets": (F.sum, expr("int(NOT is_deletion)")),
        "n_deletions": (F.sum, expr("int(is_deletion)")),
        "least_holder": (F.min, col("doc_id")),
    }
    entries_with_stats = with_group_aggregates(
        entries, ["signature"], "doc_id", aggregates
    )
    index = materialize(
        entries_with_stats.filter("n_subsets > 0 AND n_subsets + n_deletions > 1"),
        "index",
    )
    drop_materialized(entries)
    return index


def _allocate_lookups(index: DataFrame) -> DataFrame:
    """Select the posting lists ``(signature, is_deletion)`` each set must probe after dropping its costliest units.

    A segment's first unit finds equal subsets. Its second finds subsets with one shingle more or
    fewer; it depends on the first, so it is never ranked as cheaper. Units with no index entry cost
    nothing and are always kept.
    """
    second_cost = "if(is_deletion, n_subsets, n_deletions)"
    segments = (
        index.repartition("doc_id")
        .groupBy("doc_id", "band", "segment", "spare_units")
        .agg(
            expr("sum(if(is_deletion, 0, n_subsets - 1)) AS first_cost"),
            expr(f"sum({second_cost}) AS second_cost"),
            expr(
                f"collect_list(struct(signature, is_deletion, least_holder, {second_cost} AS near)) AS entries"
            ),
        )
    )
    units = segments.selectExpr(
        "*",
        "stack(2, 1, first_cost, 2, greatest(first_cost, second_cost)) AS (unit, cost)",
    )
    cost_window = Window.partitionBy("doc_id", "band").orderBy(
        desc("cost"), desc("unit"), "segment"
    )
    allocated = (
        units.filter("cost > 0")
        .withColumn("rank", row_number().over(cost_window))
        .filter("rank > spare_units")
    )
    return (
        allocated.selectExpr("doc_id", "unit", "inline(entries)")
        .filter("if(unit = 1, NOT is_deletion, near > 0)")
        .selectExpr(
            "doc_id",
            "signature",
            "unit = 2 AND NOT is_deletion AS is_deletion",
            "least_holder",
        )
    )


def _find_candidate_label_pairs(
    lookups: DataFrame, index: DataFrame, labels: DataFrame
) -> DataFrame:
    """Given sets labelled ``(doc_id, label)``, find the label pairs ``(low, high)`` that may contain a match."""
    labels = broadcast_if_small(labels.toDF("doc_id", "label"))

    def map_to_labels(entries: DataFrame, alias: str) -> DataFrame:
        return (
            entries.join(labels, "doc_id")
            .select("signature", "is_deletion", col("label").alias(alias))
            .distinct()
        )

    hits = map_to_labels(lookups, "seeker").join(
        map_to_labels(index, "holder"), ["signature", "is_deletion"]
    )
    pairs = hits.groupBy(
        least("seeker", "holder").alias("low"),
        greatest("seeker", "holder").alias("high"),
    )
    # A true match is found in both directions, so one-way hits can be pruned.
    probe_sides = pairs.agg(
        F.min("seeker").alias("first"), F.max("seeker").alias("last")
    )
    return probe_sides.filter("first = low AND last = high").select("low", "high")


def _assign_blocks(
    lookups: DataFrame, index: DataFrame, dense_sets: DataFrame
) -> DataFrame:
    """Assign each set that has a lookup to a ``block`` of bounded size; the other sets have no matches.

    Sets are grouped by the minimum ``doc_id`` in their posting lists. Each group then merges into its
    largest candidate group, because a large block would otherwise be replicated for every outlying set.
    The resulting clusters are split into blocks, smaller than required if that gives idle tasks a tile.
    """
    weight = greatest("n_bytes", lit(BLOCK_BYTES // BLOCK_SETS)).alias("weight")
    sets = lookups.groupBy("doc_id").agg(F.min("least_holder").alias("anchor"))
    sets = materialize(
        sets.join(dense_sets.select("doc_id", weight), "doc_id"), "anchors"
    )
    weights = sets.groupBy(col("anchor").alias("other")).agg(
        F.sum("weight").alias("weight")
    )
    anchor_pairs = _find_candidate_label_pairs(
        lookups, index, sets.select("doc_id", "anchor")
    )
    anchor_pairs = materialize(
        anchor_pairs.selectExpr("stack(2, low, high, high, low) AS (anchor, other)"),
        "meetings",
    )
    merge_candidates = join_lookup(
        anchor_pairs, weights, ["other"], "anchor"
    ).unionByName(weights.withColumn("anchor", col("other")))
    clusters = merge_candidates.groupBy("anchor").agg(
        expr("max_by(other, (weight, other)) AS crowd")
    )
    sets = materialize(join_lookup(sets, clusters, ["anchor"], "doc_id"), "crowds")

    with_block_counts = with_group_aggregates(
        sets, ["crowd"], "doc_id", {"blocks": (F.sum, col("weight") / BLOCK_BYTES)}
    )
    blocks_for_parallelism = least(
        col("blocks") * _MAX_SPLIT_DEPTH,
        lit(2 * math.isqrt(shuffle_parallelism(sets.sparkSession))),
    )
    salt = pmod(xxhash64("doc_id"), ceil(greatest("blocks", blocks_for_parallelism)))
    return materialize(
        with_block_counts.select("doc_id", xxhash64("crowd", salt).alias("block")),
        "blocks",
    )


def find_candidate_blocks(
    texts: DataFrame, dense_sets: DataFrame, banding: Banding
) -> tuple[DataFrame, DataFrame]:
    """Return the dense sets' ``(doc_id, block)`` and the block pairs ``(low, high)`` that may contain a match."""
    index = _build_index(texts, banding)
    lookups = materialize(_allocate_lookups(index), "lookups")
    blocks = _assign_blocks(lookups, index, dense_sets)
    pairs = materialize(
        _find_candidate_label_pairs(lookups, index, blocks), "block-pairs"
    )
    drop_materialized(index, lookups)
    return blocks, pairs
