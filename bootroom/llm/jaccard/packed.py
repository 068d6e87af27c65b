"""Shuffle small numeric records as packed binary columns.

The segment index has nearly one record per word of the corpus. As individual Spark rows, these
would cost several times their size to shuffle and sort.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bootroom.llm.arrays import from_binary, run_offsets, mix64, to_binary
from bootroom.llm.batches import Columns


@dataclass(frozen=True)
class PackedShuffle:
    """Hash-partitions records by ``key`` into ``partitions`` partitions."""

    fields: Mapping[str, type]
    key: str
    partitions: int

    @property
    def schema(self) -> str:
        return ", ".join(["target INT", *(f"{name} BINARY" for name in self.fields)])

    def pack(self, records: Mapping[str, np.ndarray]) -> Columns:
        """Pack records into one row per non-empty target partition, preserving their order for better compression."""
        partition_ids = (mix64(records[self.key]) % np.uint64(self.partitions)).astype(
            np.min_scalar_type(self.partitions)
        )
        order = partition_ids.argsort(kind="stable")
        offsets = run_offsets(partition_ids[order])
        packed = {
            name: to_binary(records[name][order].astype(dtype), offsets)
            for name, dtype in self.fields.items()
        }
        return {"target": partition_ids[order[offsets[:-1]]], **packed}

    def send(self, packed: DataFrame) -> DataFrame:
        return packed.repartitionById(self.partitions, "target")

    def unpack(self, batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
        """Unpack all records in a partition into one array per field."""
        buffers = {name: bytearray() for name in self.fields}
        for batch in batches:
            for name, buffer in buffers.items():
                buffer.extend(from_binary(batch[name])[0].data)
        return {
            name: np.frombuffer(buffers[name], dtype)
            for name, dtype in self.fields.items()
        }
