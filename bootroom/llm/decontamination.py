"""Find benchmark items inside documents by size-partitioned MinHash containment search.

MinHash works best on sets of similar size, but a benchmark item is far smaller than a document that
quotes it. Following LSH Ensemble (Zhu et al., 2016), items are partitioned by size, and each partition
gets its own sketch length. Documents are sketched in windows no larger than a partition's items. An
item and a document are a candidate pair if any MinHash value of the item equals that of any window.
Candidates are then verified by exact matching of the item's shingles against the whole document.

Suppose a document contains a fraction t of an item's q shingles, in any order and at any distance.
For one hash function, the item's minimum shingle is in the document with probability t, and is the
minimum of its window of size w with probability at least q / (q + w - 1). This determines the sketch
length for a given false negative rate, regardless of document length.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from bootroom.llm.arrays import concat_ranges, mix64
from bootroom.llm.batches import Columns, select_id_and_text, map_chunks, to_utf8
from bootroom.llm.words import (
    SHINGLE_WORDS,
    hashed_shingle_sets,
    shingle_hashes,
    shingle_set,
)
from bootroom.operators.skew import broadcast_if_small
from bootroom.sources.scratch import materialize

_MATCHES_SCHEMA = (
    "doc_id BIGINT, item_id BIGINT, shared_shingles BIGINT, item_shingles BIGINT"
)
_MAX_WINDOW_SIZE = 256
_PREFILTER_MASK = np.uint32((1 << 22) - 1)


class _SizePartition:
    """MinHash sketches of the items with more than ``max_size / 2`` and at most ``max_size`` shingles."""

    def __init__(
        self,
        max_size: int,
        items: np.ndarray,
        sets: tuple[np.ndarray, np.ndarray],
        threshold: float,
        false_negative_rate: float,
    ):
        hashes, offsets = sets
        sizes = np.diff(offsets)[items]
        self.window = min(max_size, _MAX_WINDOW_SIZE)
        collision_prob = threshold * sizes.min() / (sizes.min() + self.window - 1)
        num_hashes = (
            math.ceil(math.log(false_negative_rate) / math.log1p(-collision_prob))
            if collision_prob < 1
            else 1
        )
        self.factors = mix64(np.arange(1, num_hashes + 1)).astype(
            np.uint32
        ) | np.uint32(1)

        shingles = hashes[concat_ranges(offsets[items], sizes)].astype(np.uint32)
        sketches = np.stack(
            [
                np.minimum.reduceat(shingles * factor, sizes.cumsum() - sizes)
                for factor in self.factors
            ]
        )
        order = sketches.argsort(axis=1)
        self.minima = np.take_along_axis(sketches, order, axis=1)
        self.items = items.astype(np.int32)[order]
        self.screen = np.zeros(int(_PREFILTER_MASK) + 1, dtype=bool)
        self.screen[sketches & _PREFILTER_MASK] = True

    def candidates(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield a document's row index and the items that share a MinHash value with one of its windows."""
        window_counts = -(-np.diff(offsets) // self.window)
        window_rows = np.repeat(np.arange(len(window_counts)), window_counts)
        positions = (
            offsets[window_rows]
            + concat_ranges(0, window_counts) * self.window
            + np.arange(self.window)[:, None]
        )
        windows = shingles[np.minimum(positions, offsets[window_rows + 1] - 1)]
        for factor, item_minhashes, items in zip(self.factors, self.minima, self.items):
            minhashes = (windows * factor).min(axis=0)
            prefiltered = np.flatnonzero(self.screen.take(minhashes & _PREFILTER_MASK))
            starts = item_minhashes.searchsorted(minhashes[prefiltered])
            stops = item_minhashes.searchsorted(minhashes[prefiltered], "right")
            has_match = starts < stops
            for row, start, stop in set(
                zip(
                    window_rows[prefiltered[has_match]].tolist(),
                    starts[has_match],
                    stops[has_match],
                )
            ):
                yield row, items[start:stop]


class _ItemIndex:
    """Containment search index over one block of benchmark items."""

    def __init__(
        self,
        items: Sequence[tuple[int | None, bytes]],
        shingle_words: int,
        min_percent: int,
        false_negative_rate: float,
    ):
        self.items = items
        self.width = shingle_words
        self.percent = min_percent
        sets = hashed_shingle_sets(
            pa.array([text for _, text in items], pa.binary()), shingle_words
        )
        sizes = np.diff(sets[1])
        max_sizes = np.array(
            [size and 1 << (size - 1).bit_length() for size in sizes.tolist()]
        )
        self.partitions = [
            _SizePartition(
                max_size,
                np.flatnonzero(max_sizes == max_size),
                sets,
                min_percent / 100,
                false_negative_rate,
            )
            for max_size in sorted(set(max_sizes.tolist()) - {0})
        ]

    def search(self, chunk: pa.RecordBatch) -> Columns:
        hashes, offsets = shingle_hashes(chunk["text"], self.width)
        shingles = hashes.astype(np.uint32)
        candidates = defaultdict(set)
        for partition in self.partitions:
            for row, items in partition.candidates(shingles, offsets):
                candidates[row].update(items.tolist())
        matches = [
            (chunk["doc_id"][row].as_py(), *match)
            for row, items in candidates.items()
            for match in self._verify(chunk["text"][row].as_py(), items)
        ]
        names = ("doc_id", "item_id", "shared_shingles", "item_shingles")
        return {name: [match[i] for match in matches] for i, name in enumerate(names)}

    def _verify(
        self, text: bytes, candidates: set[int]
    ) -> Iterator[tuple[int | None, int, int]]:
        doc_shingles = shingle_set(text, self.width)
        for item_id, item_text in map(self.items.__getitem__, candidates):
            item_shingles = shingle_set(item_text, self.width)
            overlap = len(item_shingles & doc_shingles)
            if 100 * overlap >= self.percent * len(item_shingles):
                yield item_id, overlap, len(item_shingles)


def find_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    min_percent: int = 75,
    shingle_words: int = SHINGLE_WORDS,
    miss_chance: float = 1e-9,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Find pairs where a document contains at least ``min_percent`` of an item's distinct shingles.

    Reads ``docs(doc_id, text)`` and ``items(item_id, text)``. Returns ``doc_id``, ``item_id``,
    ``shared_shingles``, ``item_shingles`` and their ratio ``containment``. There are no false
    positives; the false negative probability per pair is at most ``miss_chance``.

    Documents are never shuffled. Items are sent to the executors in blocks of about ``block_bytes``
    (texts plus sketches), and the documents are scanned once per block.

    Null texts and texts without words match nothing. An item shorter than a shingle matches only a
    document with exactly those words. Null ids are preserved, and output rows are deduplicated.
    """
    if not 0 < min_percent <= 100 or not 0 < miss_chance < 1:
        raise ValueError(
            "min_percent must be from 1 to 100, and miss_chance between 0 and 1"
        )
    items = items.select(col("item_id").cast("long"), to_utf8().alias("text"))
    sketch_bytes = 640
    total_bytes = items.agg(F.sum(length("text") + sketch_bytes)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / block_bytes)
    block_matches = []
    for block_id in range(num_blocks):
        block = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        ).distinct()
        index = _ItemIndex(
            list(map(tuple, block.collect())), shingle_words, min_percent, miss_chance
        )
        block_matches.append(
            materialize(
                map_chunks(select_id_and_text(docs), index.search, _MATCHES_SCHEMA),
                "contamination",
            )
        )
    matches = reduce(DataFrame.union, block_matches).distinct()
    return matches.withColumn(
        "containment", col("shared_shingles") / col("item_shingles")
    )


def build_contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Aggregate the output of ``find_benchmark_matches`` to one row per distinct ``doc_id``, including null.

    The columns are ``contaminated``, ``max_containment`` (0 without a match) and the sorted ``item_ids``.
    """
    docs_and_matches = docs.select(col("doc_id").cast("long")).unionByName(
        matches, allowMissingColumns=True
    )
    return docs_and_matches.groupBy("doc_id").agg(
        (count("containment") > 0).alias("contaminated"),
        coalesce(F.max("containment"), lit(0.0)).alias("max_containment"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_benchmark_matches`` matches to any item.

    Rows that share an id are kept or dropped together. Rows with a null id are keyed by a hash of their text.
    """
    join_key = coalesce(docs["doc_id"].cast("long"), xxhash64(docs["text"]))
    matches = find_benchmark_matches(
        docs.select(join_key.alias("doc_id"), "text"), items, **options
    )
    contaminated_ids = broadcast_if_small(
        materialize(matches.select("doc_id").distinct(), "contaminated")
    )
    return docs.join(
        contaminated_ids, join_key == contaminated_ids["doc_id"], "left_anti"
    )
