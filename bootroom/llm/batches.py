"""Apply vectorised functions to a DataFrame's text column in size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bootroom.llm.arrays import from_binary, run_offsets

CHUNK_BYTES = 1 << 19

_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, object]


def to_utf8(text: Column | str = "text") -> Column:
    """Encode a string column as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as non-null binary."""
    return docs_df.select(col("doc_id").cast("long"), to_utf8().alias("text"))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 2 MB, unless the session already sets a limit.

    The default batch is 10,000 rows, and both the JVM and Python hold copies outside the executor heap.
    """
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, "2m")


def iter_chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into chunks with about ``CHUNK_BYTES`` of ``text`` each."""
    _, offsets = from_binary(batch["text"])
    for start, stop in pairwise(run_offsets(offsets[:-1] // CHUNK_BYTES)):
        yield batch[start:stop]


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, converting the name-to-column mappings it yields to the schema's types."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches):
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)

    limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk of a DataFrame with a binary ``text`` column, without a shuffle."""
    return map_partitions(
        df,
        lambda batches: (
            func(chunk) for batch in batches for chunk in iter_chunks(batch)
        ),
        schema,
    )
