"""Verify candidates by exact Jaccard similarity, one tile at a time.

A *tile* is a pair of sets, a pair of blocks, or a block paired with itself. Each pair of sets is compared
in at most one tile. A tile emits one row per matched set rather than per edge, so its output is linear in its size.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bootroom.llm.batches import Columns, iter_chunks, map_partitions
from bootroom.llm.jaccard.segments import Banding
from bootroom.llm.words import shingle_set
from bootroom.operators.skew import shuffle_parallelism

TILE_KEY = ("of_blocks", "low", "high")

_COLUMNS_PER_BATCH = 2048
_ROWS_PER_BATCH = 10_000


def _intersection_sizes(sets: Sequence[set]) -> np.ndarray:
    """Compute pairwise intersection sizes from incidence matrix products. The diagonal is not meaningful."""
    if len(sets) == 2:
        return np.full((2, 2), len(sets[0] & sets[1]))
    shared = (
        shingle
        for shingle, count in Counter(chain.from_iterable(sets)).items()
        if count > 1
    )
    column_index = {shingle: column for column, shingle in enumerate(shared)}
    set_columns = [
        [column_index[shingle] for shingle in shingles if shingle in column_index]
        for shingles in sets
    ]
    rows = np.repeat(np.arange(len(sets)), list(map(len, set_columns)))
    columns = np.fromiter(chain(*set_columns), np.int64)
    overlaps = np.zeros((len(sets), len(sets)), np.int32)
    for start in range(0, len(column_index), _COLUMNS_PER_BATCH):
        width = min(_COLUMNS_PER_BATCH, len(column_index) - start)
        in_batch = (start <= columns) & (columns < start + width)
        incidence = np.zeros((len(sets), width), np.float32)
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps


def _connected_components(adjacency: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the members of each connected component of a symmetric adjacency matrix, skipping isolated nodes."""
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        members = frontier = np.flatnonzero(unvisited)[:1]
        while len(frontier):
            unvisited[frontier] = False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
            members = np.concatenate([members, frontier])
        yield members


def _verify_tile(
    banding: Banding, seats: Sequence[dict]
) -> Iterator[tuple[int, int, int]]:
    sets = [shingle_set(record["text"], banding.shingle_words) for record in seats]
    ids, sides, copies = (
        np.array([record[name] for record in seats])
        for name in ("doc_id", "side", "n_copies")
    )
    sizes = np.array(list(map(len, sets)))
    overlaps = map(np.int64, _intersection_sizes(sets))
    adjacency = np.stack(
        [
            100 * row >= banding.percent * (size + sizes - row)
            for size, row in zip(sizes, overlaps)
        ]
    )
    np.fill_diagonal(adjacency, False)
    if seats[0]["low"] != seats[0]["high"]:
        adjacency &= sides[:, None] != sides
    for members in _connected_components(adjacency):
        root = ids[members].min()
        yield from (
            (ids[member], root, copies[adjacency[member]].sum()) for member in members
        )


def verify(seats: DataFrame, banding: Banding) -> DataFrame:
    """Compare the shingle sets assigned to each tile.

    ``seats`` holds the tile assignments: the ``TILE_KEY`` columns, ``side``, ``doc_id``, ``n_copies`` and ``text``.

    Returns one row per tile and matched set, with ``doc_id``, ``tile_root`` (the minimum id in its connected
    component within the tile) and ``n_links`` (the number of documents it matches there, including duplicates).
    """

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            row
            for batch in batches
            for chunk in iter_chunks(batch)
            for row in chunk.to_pylist()
        )
        tiles = (
            {record["doc_id"]: record for record in tile}
            for _, tile in groupby(rows, itemgetter(*TILE_KEY))
        )
        matches = (
            match
            for tile in tiles
            for match in _verify_tile(banding, list(tile.values()))
        )
        while batch := list(islice(matches, _ROWS_PER_BATCH)):
            yield dict(zip(("doc_id", "tile_root", "n_links"), np.array(batch).T))

    by_tile = seats.repartition(
        shuffle_parallelism(seats.sparkSession), *TILE_KEY
    ).sortWithinPartitions(*TILE_KEY)
    return map_partitions(
        by_tile, verify_partition, "doc_id BIGINT, tile_root BIGINT, n_links BIGINT"
    )
