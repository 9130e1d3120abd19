"""Helpers for running NumPy code over text columns on executors, in bounded chunks."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from loglake.llm.columns import text_or_empty
from loglake.llm.texts import MAX_TEXTS

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
_CHUNK_BYTES = 1 << 17


def iter_chunk_slices(*columns: pa.Array | pa.ChunkedArray) -> Iterator[slice]:
    """Yield row slices that chunk text columns. Only a chunk's last row may cross the byte cap."""
    row_bytes = sum(
        pc.binary_length(column).to_numpy().astype(np.int64) for column in columns
    )
    offsets = np.cumsum(row_bytes) - row_bytes
    start = 0
    while start < len(offsets):
        end = min(
            int(np.searchsorted(offsets, offsets[start] + _CHUNK_BYTES)),
            start + MAX_TEXTS,
        )
        yield slice(start, end)
        start = end


def map_text_batches(
    df: DataFrame,
    text_columns: list[Column | str],
    schema: str,
    batch_fn: Callable[..., Mapping],
) -> DataFrame:
    """Add the columns of ``schema`` to ``df`` without a shuffle, replacing any of the same name.

    ``batch_fn`` receives a list of strings for each of ``text_columns``, with nulls as empty
    strings, and returns a mapping from each new column name to its values.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    def annotate_batch(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for chunk_slice in iter_chunk_slices(*columns):
            outputs = batch_fn(*[column[chunk_slice].to_pylist() for column in columns])
            arrays = [pa.array(outputs[field.name], field.type) for field in arrow_type]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=list(arrow_type)))
        return pa.concat_arrays(chunks)

    result = F.arrow_udf(annotate_batch, output_schema)(
        *map(text_or_empty, text_columns)
    )
    return df.withColumns({name: result[name] for name in output_schema.names})


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array whose row ``i`` holds ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
