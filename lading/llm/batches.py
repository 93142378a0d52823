"""Run Python functions over Arrow slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Text bytes handed to a function at once; a longer text forms a slice of its own.
SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``text`` takes about ``limit`` bytes."""
    lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0)
    filled = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64) // limit
    start = 0
    for end in [*(np.flatnonzero(np.diff(filled)) + 1).tolist(), batch.num_rows]:
        if end > start:
            yield batch.slice(start, end - start)
        start = end


def map_slices(df: DataFrame, make: Callable[[], Callable], schema: str,
               limit: int = SLICE_BYTES) -> DataFrame:
    """Rows that ``make()`` returns for each slice of ``df``, which has a ``text`` column.

    A slice takes about ``limit`` bytes of text. ``make`` runs once in every task and returns a function from a record
    batch to a dict of equally long columns, named as in ``schema``.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        function = make()
        for batch in batches:
            for part in slices(batch, limit):
                columns = function(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[f.name], type=f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def texts(batch: pa.RecordBatch) -> list[str]:
    """The ``text`` column with null read as empty."""
    return [t or "" for t in batch.column("text").to_pylist()]
