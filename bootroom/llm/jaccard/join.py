"""Group and deduplicate near-duplicate documents."""

from itertools import pairwise

import numpy as np
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    length,
    max_by,
    struct,
    to_json,
    xxhash64,
)

from bootroom.llm.batches import select_id_and_text, map_chunks, to_utf8
from bootroom.llm.jaccard.allocation import find_candidate_blocks
from bootroom.llm.jaccard.segments import Banding
from bootroom.llm.jaccard.short_lists import find_short_list_candidates
from bootroom.llm.jaccard.verification import verify
from bootroom.llm.words import SHINGLE_WORDS, hashed_shingle_sets
from bootroom.operators.components import component_roots
from bootroom.operators.skew import broadcast_if_small, join_lookup, with_group_stats
from bootroom.sources.scratch import materialize

_ROW_KEY = ["doc_id", "text_hash"]


def _group_identical_sets(texts: DataFrame, banding: Banding) -> DataFrame:
    """Return one row per id with its shingle set's stats, and the ``group_min`` id and count of identical sets."""

    def compute_set_stats(chunk):
        hashes, offsets = hashed_shingle_sets(chunk["text"], banding.shingle_words)
        sizes = np.diff(offsets)
        return {
            "doc_id": chunk["doc_id"],
            "n_bytes": pc.binary_length(chunk["text"]),
            "text_hash": chunk["text_hash"],
            "fingerprint": [
                xxhash.xxh3_128_digest(hashes[start:stop])
                for start, stop in pairwise(offsets)
            ],
            "n_shingles": sizes,
            "band": banding.home(sizes),
            "home_reach": banding.home_reach(sizes),
            "guest_reach": banding.guest_reach(sizes),
        }

    set_stats = map_chunks(
        texts,
        compute_set_stats,
        "doc_id BIGINT, n_bytes INT, text_hash BIGINT, fingerprint BINARY, n_shingles BIGINT, "
        "band INT, home_reach INT, guest_reach INT",
    )
    longest = F.max(struct(*set_stats.columns[1:])).alias("longest")
    per_id = set_stats.groupBy("doc_id").agg(longest, count("*").alias("n_rows"))
    per_id = materialize(per_id.select("doc_id", "n_rows", "longest.*"), "sets")
    return materialize(
        with_group_stats(per_id, ["fingerprint"], "doc_id").drop("fingerprint"),
        "members",
    )


def _assign_tiles(texts: DataFrame, members: DataFrame, banding: Banding) -> DataFrame:
    """Assign distinct candidate sets to verification tiles. Each row maps a set to one ``side`` of a tile."""
    is_canonical = expr("doc_id = group_min AND n_shingles > 0")
    sets = members.filter(is_canonical)
    # List only the exceptions to keep the lookup side of the join small; unlisted ids keep their row.
    exceptions = members.filter(~is_canonical | (col("n_rows") > 1))
    exceptions = exceptions.select(
        "doc_id", is_canonical.alias("is_set"), col("text_hash").alias("chosen")
    )
    distinct_texts = texts.join(broadcast_if_small(exceptions), "doc_id", "left")
    distinct_texts = distinct_texts.filter(
        "coalesce(is_set AND text_hash = chosen, true)"
    ).select("doc_id", "text")
    candidates, dense_sets = find_short_list_candidates(distinct_texts, sets, banding)

    pairs = candidates.selectExpr(
        "least(doc_id, other_id) AS low", "greatest(doc_id, other_id) AS high"
    ).distinct()
    both_sides = "explode(array_distinct(array(low, high))) AS side"
    assignments = pairs.selectExpr("false AS of_blocks", "*", both_sides).withColumn(
        "doc_id", col("side")
    )
    if not dense_sets.isEmpty():
        dense_texts = texts.join(
            broadcast_if_small(dense_sets.select(_ROW_KEY)), _ROW_KEY, "left_semi"
        ).distinct()
        blocks, block_pairs = find_candidate_blocks(dense_texts, dense_sets, banding)
        block_sides = block_pairs.selectExpr("true AS of_blocks", "*", both_sides)
        assignments = assignments.unionByName(
            block_sides.join(blocks.withColumnRenamed("block", "side"), "side")
        )
    return materialize(
        assignments.join(
            sets.selectExpr(*_ROW_KEY, "group_size AS n_copies"), "doc_id"
        ),
        "seats",
    )


def _find_duplicate_groups(docs: DataFrame, banding: Banding) -> DataFrame:
    texts = (
        select_id_and_text(docs)
        .filter("doc_id IS NOT NULL")
        .withColumn("text_hash", xxhash64("text"))
    )
    members = _group_identical_sets(texts, banding)
    tiled_texts = texts.join(
        broadcast_if_small(_assign_tiles(texts, members, banding)), _ROW_KEY
    ).drop("text_hash")
    links = materialize(verify(tiled_texts, banding), "links")
    roots = component_roots(links.selectExpr("doc_id AS node", "tile_root AS other"))
    per_set = (
        links.unionByName(
            roots.withColumnRenamed("node", "doc_id"), allowMissingColumns=True
        )
        .groupBy(col("doc_id").alias("group_min"))
        .agg(F.min("root").alias("root"), F.sum("n_links").alias("n_links"))
    )
    return join_lookup(members, per_set, ["group_min"], "doc_id").selectExpr(
        "doc_id",
        "n_shingles",
        "if(n_shingles = 0, doc_id, coalesce(root, group_min)) AS component_id",
        "if(n_shingles = 0, 0, group_size - 1 + coalesce(n_links, 0)) AS n_links",
        "n_rows",
    )


def near_duplicate_groups(
    docs: DataFrame, min_percent: int = 75, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Link documents in ``docs(doc_id, text)`` whose shingle sets have Jaccard similarity of at least ``min_percent``.

    Returns one row per id: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its connected
    component) and ``n_links`` (the number of other documents directly linked to it). The result is exact.

    Identical sets are deduplicated first, so any number of exact duplicates takes linear time. A group of
    distinct but similar texts takes quadratic time, as counting its links requires, but that work is
    distributed over tiles of bounded size and the individual links are never materialized.

    Null texts and texts without words have no shingles and no links. Rows with a null id are excluded.
    Rows that share an id are treated as one document with the longest of their texts; a hash breaks ties.
    """
    return _find_duplicate_groups(docs, Banding(min_percent, shingle_words)).drop(
        "n_rows"
    )


def drop_near_duplicates(
    docs: DataFrame, min_percent: int = 75, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row with the minimum id from each group of ``near_duplicate_groups``.

    Rows with a null id belong to no group and are kept.
    """
    groups = _find_duplicate_groups(docs, Banding(min_percent, shingle_words))
    duplicates = groups.selectExpr("doc_id", "doc_id = component_id AS stays").filter(
        "NOT stays OR n_rows > 1"
    )
    duplicates = materialize(duplicates, "duplicates")
    unique_docs = docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    ).select(docs["*"])
    repeated_ids = duplicates.filter("stays").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    sort_key = struct(length(to_utf8()), xxhash64(to_utf8()), to_json(struct("*")))
    rows = docs.select("doc_id", struct("*").alias("row"), sort_key.alias("rank"))
    rows = rows.join(broadcast_if_small(repeated_ids), "doc_id", "left_semi")
    return unique_docs.union(
        rows.groupBy("doc_id").agg(max_by("row", "rank").alias("row")).select("row.*")
    )
