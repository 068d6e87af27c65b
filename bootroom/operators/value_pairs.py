"""Compute exact group counts for every column pair without shuffling one row per pair of cells.

Each value pair is counted in exactly one bucket, determined only by the two values. A *rare* value is the
shuffle key of a single record that also holds the row's frequent values and its shorter rare values. Pairs
of two *frequent* values are pre-aggregated before the shuffle, so hot keys cause no task skew.
The counts are reused for both directions, and a second shuffle merges each group's partial aggregates.

Both shuffles send records as compressed blocks, and the number of buckets scales with the table size.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from bootroom.functions.sqltext import array_of, quoted

COUNTS = ("pair_count", "group_count", "broken_groups", "violating_rows")
COMMON_VALUES = 1024
CELLS_PER_BUCKET = 1 << 22
CELLS_PER_CHUNK = 1 << 20

_CELL_DTYPE = np.dtype("V16")
_NULL_CELL = np.zeros(1, _CELL_DTYPE)
_PAIR_DTYPE = np.dtype(
    [("b", "i4"), ("a_value", _CELL_DTYPE), ("b_value", _CELL_DTYPE), ("count", "i8")]
)
_PARTIAL_DTYPE = np.dtype(
    [
        ("a", "i4"),
        ("b", "i4"),
        ("value", _CELL_DTYPE),
        ("size", "i8"),
        ("majority", "i8"),
        ("variants", "i8"),
    ]
)
_BLOCK_SCHEMA = "bucket BIGINT, size BIGINT, block BINARY"


def group_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return partial ``COUNTS`` for column index ``b`` grouped by column index ``a``; sum them to get the totals."""
    num_columns, row_count = len(columns), df.count()
    buckets = row_count * num_columns // CELLS_PER_BUCKET + 1
    num_partitions = max(
        buckets * num_columns // 4, df.sparkSession.sparkContext.defaultParallelism
    )
    rows = df.selectExpr(f"{_pack_row(columns)} AS cells")
    common = _find_frequent_values(
        rows, num_columns, row_count, max(COMMON_VALUES, buckets)
    )
    return (
        rows.mapInArrow(
            partial(_bucket_rows, common, buckets),
            f"{_BLOCK_SCHEMA}, a BIGINT, is_counted BOOLEAN",
        )
        .repartition(num_partitions, "a", "bucket")
        .groupBy("a", "bucket")
        .applyInArrow(
            lambda blocks: _count_pairs(blocks, num_columns, num_partitions),
            _BLOCK_SCHEMA,
        )
        .repartition(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            _count_groups,
            f"a INT, b INT, {', '.join(f'{name} BIGINT' for name in COUNTS)}",
        )
    )


def _pack_row(columns: Sequence[str]) -> str:
    """Build SQL that packs a row into 16 bytes per cell: padded text if shorter, else its MD5 hash. Null is all zeros."""
    binary_values = array_of(f"binary(string({quoted(name)}))" for name in columns)
    cell_expr = f"""CASE WHEN text IS NULL THEN X'{_NULL_CELL.tobytes().hex()}'
                    WHEN length(text) < 16 THEN rpad(concat(text, X'01'), 16, X'FF')
                    ELSE unhex(md5(text)) END"""
    return (
        f"aggregate({binary_values}, X'', (cells, text) -> concat(cells, {cell_expr}))"
    )


def _find_frequent_values(
    rows: DataFrame, num_columns: int, row_count: int, limit: int
) -> list[np.ndarray]:
    """Return null and up to ``limit`` values per column, including all that occur in over ``2 / limit`` of the rows.

    These values only determine where a pair is counted, so the selection does not affect the counts.
    """

    def find_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in _iter_chunks(batches, num_columns):
            for column in range(num_columns):
                values, indices = _dictionary_encode(cells[:, column])
                counts = np.bincount(indices)
                is_candidate = (counts * limit >= len(cells)) & (values != _NULL_CELL)
                candidates = pa.table(
                    {
                        "value": _to_arrow(values[is_candidate]).cast(pa.binary()),
                        "count": counts[is_candidate],
                    }
                )
                yield from _to_labelled_batches(candidates, a=column)

    grouped = rows.mapInArrow(
        find_candidates, "value BINARY, count BIGINT, a BIGINT"
    ).groupBy("a", "value")
    frequent_df = grouped.agg(F.sum("count").alias("count")).where(
        col("count") * limit >= row_count
    )
    common = [bytearray(_NULL_CELL) for _ in range(num_columns)]
    for column, value, _ in sorted(frequent_df.collect()):
        common[column] += value
    return [np.frombuffer(values, _CELL_DTYPE) for values in common]


def _bucket_rows(
    common: list[np.ndarray], buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each column ``a``, yield blocks of the rows where its value is rare and of its pre-aggregated frequent pairs."""
    num_columns = len(common)
    dictionary_sizes = [len(values) for values in common]
    for cells in _iter_chunks(batches, num_columns):
        indices = np.stack(
            [_dictionary_encode(cells[:, a], common[a])[1] for a in range(num_columns)]
        ).T
        is_rare = indices >= dictionary_sizes
        is_frequent = ~is_rare & (indices > 0)
        lengths = (cells[..., None].view(np.uint8) != 0xFF).sum(axis=2, dtype=np.int32)
        ranks = np.where(is_rare, lengths * num_columns + np.arange(num_columns), -1)
        cells = np.where(is_rare, cells, _encode_frequent_values(indices))
        for a in range(num_columns):
            rows = cells[is_rare[:, a]]
            row_ranks = ranks[is_rare[:, a]]
            rows[row_ranks > row_ranks[:, [a]]] = _NULL_CELL
            yield from _to_labelled_batches(
                _to_blocks(rows, rows[:, a], buckets), a=a, is_counted=False
            )

            pair_counts = [np.empty(0, _PAIR_DTYPE)]
            for b in range(a + 1, num_columns):
                keys = (indices[:, a] * dictionary_sizes[b] + indices[:, b])[
                    is_frequent[:, a] & is_frequent[:, b]
                ]
                keys, counts = np.unique(keys, return_counts=True)
                pair_counts.append(
                    _make_records(
                        _PAIR_DTYPE,
                        b,
                        *map(
                            _encode_frequent_values,
                            np.divmod(keys, dictionary_sizes[b]),
                        ),
                        counts,
                    )
                )
            pairs = np.concatenate(pair_counts)
            yield from _to_labelled_batches(
                _to_blocks(pairs, pairs["a_value"], buckets), a=a, is_counted=True
            )


def _count_pairs(blocks: pa.Table, num_columns: int, buckets: int) -> pa.Table:
    """Count one bucket's value pairs and return partial aggregates for both directions, bucketed by group key."""
    a = blocks["a"][0].as_py()
    is_counted = blocks["is_counted"].to_numpy()
    rows = _from_blocks(
        blocks.filter(~is_counted), np.dtype((_CELL_DTYPE, (num_columns,)))
    )
    pairs = _from_blocks(blocks.filter(is_counted), _PAIR_DTYPE)
    pairs = _make_records(
        _PAIR_DTYPE,
        *_aggregate_records(pairs, ["b", "a_value", "b_value"], [("count", "sum")]),
    )
    aggregates = [("count", "sum"), ("count", "max"), ("count", "count")]
    b_columns, *group_stats = _aggregate_records(pairs, ["b", "b_value"], aggregates)
    partials = [
        _make_records(
            _PARTIAL_DTYPE, a, *_aggregate_records(pairs, ["b", "a_value"], aggregates)
        ),
        _make_records(_PARTIAL_DTYPE, b_columns, a, *group_stats),
    ]

    a_values, a_indices = _dictionary_encode(rows[:, a])
    for b in set(range(num_columns)) - {a}:
        b_values, b_indices = _dictionary_encode(rows[:, b])
        left_indices, right_indices, counts = _count_distinct_pairs(
            a_indices, b_indices, b_indices > 0
        )
        partials += [
            _partial_aggregates(a, b, a_values, left_indices, counts),
            _partial_aggregates(b, a, b_values, right_indices, counts),
        ]
    partials = np.concatenate(partials)
    return _to_blocks(partials, partials["value"], buckets)


def _count_distinct_pairs(
    left_indices: np.ndarray, right_indices: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct index pairs in the rows selected by ``mask``, and their counts."""
    base = right_indices.max(initial=0) + 1
    keys, counts = np.unique(
        (left_indices * base + right_indices)[mask], return_counts=True
    )
    return *np.divmod(keys, base), counts


def _partial_aggregates(
    a: int, b: int, values: np.ndarray, numbers: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Partially aggregate distinct pairs by column ``a``. ``numbers`` holds each pair's index into ``values``."""
    group_size, majority_count, distinct_count = np.zeros((3, len(values)), np.int64)
    np.add.at(group_size, numbers, counts)
    np.maximum.at(majority_count, numbers, counts)
    np.add.at(distinct_count, numbers, 1)
    return _make_records(
        _PARTIAL_DTYPE, a, b, values, group_size, majority_count, distinct_count
    ).compress(group_size > 0)


def _count_groups(blocks: pa.Table) -> pa.Table:
    """Merge one bucket's partial aggregates, then sum the group statistics for each column pair."""
    aggregates = [("size", "sum"), ("majority", "max"), ("variants", "sum")]
    a, b, _, group_size, majority_count, distinct_count = _aggregate_records(
        _from_blocks(blocks, _PARTIAL_DTYPE), ["a", "b", "value"], aggregates
    )
    column_names = ["a", "b", *COUNTS]
    groups = pa.table(
        [
            a,
            b,
            group_size,
            np.ones_like(group_size),
            (distinct_count > 1).astype(np.int64),
            group_size - majority_count,
        ],
        column_names,
    )
    totals = groups.group_by(["a", "b"], use_threads=False).aggregate(
        [(name, "sum") for name in COUNTS]
    )
    return totals.rename_columns(column_names)


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], num_columns: int
) -> Iterator[np.ndarray]:
    """Yield a partition's rows as matrices of about ``CELLS_PER_CHUNK`` cells."""
    buffer = bytearray()
    for batch in batches:
        buffer += b"".join(batch["cells"].to_pylist())
        if len(buffer) >= CELLS_PER_CHUNK * _CELL_DTYPE.itemsize:
            yield np.frombuffer(buffer, _CELL_DTYPE).reshape(-1, num_columns)
            buffer = bytearray()
    if buffer:
        yield np.frombuffer(buffer, _CELL_DTYPE).reshape(-1, num_columns)


def _dictionary_encode(
    cells: np.ndarray, known_values: np.ndarray = _NULL_CELL
) -> tuple[np.ndarray, np.ndarray]:
    """Return the dictionary of distinct values, with ``known_values`` first, and each cell's index into it."""
    encoded = _to_arrow(np.append(known_values, cells)).dictionary_encode()
    return _to_numpy(encoded.dictionary), _to_numpy(encoded.indices)[
        len(known_values) :
    ].astype(np.int64)


def _encode_frequent_values(numbers: np.ndarray) -> np.ndarray:
    """Encode frequent values as dictionary indices, which compress well. Unlike padded text, these cells end in zero."""
    words = np.zeros((*numbers.shape, 2), np.int64)
    words[..., 0] = numbers
    return words.view(_CELL_DTYPE)[..., 0]


def _make_records(kind: np.dtype, *fields: np.ndarray | int) -> np.ndarray:
    return np.rec.fromarrays(np.broadcast_arrays(*fields), kind).view(kind, np.ndarray)


def _aggregate_records(
    records: np.ndarray, keys: list[str], aggregates: list[tuple[str, str]]
) -> list[np.ndarray]:
    """Group records by ``keys`` and return the key columns followed by the aggregate columns."""
    table = pa.table(
        {name: _to_arrow(records[name]) for name in (*keys, *dict(aggregates))}
    )
    groups = table.group_by(keys, use_threads=False).aggregate(aggregates)
    return [_to_numpy(column.combine_chunks()) for column in groups.columns]


def _to_blocks(records: np.ndarray, keys: np.ndarray, buckets: int) -> pa.Table:
    """Hash-partition records by key into one block per non-empty bucket, transposing bytes before compression."""
    first_word, second_word = keys[:, None].view(np.uint64).T
    hashes = (hash_array(hash_array(first_word) ^ second_word) >> 32).astype(np.int64)
    order = np.argsort(hashes, kind="stable")
    bucket_ids, starts, sizes = np.unique(
        hashes[order] * buckets >> 32, return_index=True, return_counts=True
    )
    chunks = (
        records.take(order[start : start + size], axis=0)
        for start, size in zip(starts, sizes)
    )
    byte_planes = (
        chunk.view(np.uint8).reshape(len(chunk), -1).T.ravel() for chunk in chunks
    )
    blocks = pa.array(
        [pa.compress(plane, "zstd", asbytes=True) for plane in byte_planes], pa.binary()
    )
    return pa.table({"bucket": bucket_ids, "size": sizes, "block": blocks})


def _from_blocks(blocks: pa.Table, kind: np.dtype) -> np.ndarray:
    sizes = blocks["size"].to_pylist()
    records = np.empty((sum(sizes), kind.itemsize), np.uint8)
    for chunk, block in zip(
        np.split(records, np.cumsum(sizes, dtype=int)), blocks["block"]
    ):
        byte_planes = pa.decompress(block.as_buffer(), chunk.size, "zstd")
        chunk[:] = np.frombuffer(byte_planes, np.uint8).reshape(-1, len(chunk)).T
    return np.frombuffer(records.ravel(), kind)


def _to_labelled_batches(table: pa.Table, **labels: int) -> list[pa.RecordBatch]:
    for name, label in labels.items():
        table = table.append_column(name, pa.repeat(label, len(table)))
    return table.to_batches()


def _to_arrow(values: np.ndarray) -> pa.Array:
    if values.dtype != _CELL_DTYPE:
        return pa.array(values)
    return pa.Array.from_buffers(
        pa.binary(16), len(values), [None, pa.py_buffer(values.tobytes())]
    )


def _to_numpy(values: pa.Array) -> np.ndarray:
    if values.type != pa.binary(16):
        return values.to_numpy()
    return np.frombuffer(
        values.buffers()[1] or b"",
        _CELL_DTYPE,
        len(values),
        values.offset * _CELL_DTYPE.itemsize,
    )
