"""Fetch data lines from a manifest of many small CSV files directly on the executors.

Spark's readers look up every file through the driver and create a parser for each, which costs
several times more than parsing a few kilobytes. Here, tasks only fetch bytes and Spark splits them
into lines. Any large files in the manifest are split into blocks and distributed across tasks.
"""

import math
import re
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loglake.functions.csv_text import is_blank
from loglake.sources.manifests import for_each
from loglake.sources.storage import Folder

MANY_FILES = 1_000
# Maximum mean file size for a manifest's files to count as small.
SMALL_FILE_BYTES = 1 << 18
BLOCK_BYTES = 1 << 19

_TASK_BYTES = 32 << 20
_OPEN_COST_BYTES = 1 << 12
_BLOCKS_PER_BATCH = 64
_PEEK_BYTES = 1 << 12
_FETCHED_SCHEMA = "block_text binary, modified_micros bigint"

_HEADER_PATTERN = re.compile(rb"[\x00-\x20]*[^\r\n]*")
_LINE_END_PATTERN = re.compile(rb"[\r\n]")
_NON_BLANK_PATTERN = re.compile(rb"[^\x00-\x20]")


def estimate_fetch_tasks(files: DataFrame) -> int | None:
    """Estimate the fetch task count for a manifest of many small files; otherwise return None."""
    if "size_bytes" not in files.columns:
        return None
    num_files, total_bytes = files.select(
        F.count("*"), F.zeroifnull(F.sum("size_bytes"))
    ).first()
    if num_files < MANY_FILES or total_bytes > num_files * SMALL_FILE_BYTES:
        return None
    num_tasks = math.ceil((total_bytes + num_files * _OPEN_COST_BYTES) / _TASK_BYTES)
    return max(num_tasks, files.sparkSession.sparkContext.defaultParallelism)


def fetch_data_lines(
    root: Folder, files: DataFrame, tasks: int, skip_missing: bool = False
) -> DataFrame:
    """Fetch the given files and return one row per ``line``, excluding blank lines and headers.

    ``files`` is a batch or streaming DataFrame with ``source_key`` and ``size_bytes``. Its columns
    are preserved. ``landed_at`` is each file's modification time when read, truncated to
    milliseconds to match Spark's readers.
    """
    fetched_schema = StructType.fromDDL(_FETCHED_SCHEMA)
    block_bytes = BLOCK_BYTES
    arrow_schema = to_arrow_schema(fetched_schema)

    def fetch_block(block: dict) -> dict:
        key = block["source_key"]
        start = block["block_start"]
        stop = start + block_bytes
        try:
            text = _read_block(
                root, key, start, stop if stop < block["size_bytes"] else None
            )
            if (file_info := root.stat(key)) is None:
                raise FileNotFoundError(root.uri(key))
        except FileNotFoundError:
            if skip_missing:
                return {}
            raise
        return {
            "block_text": text,
            "modified_micros": file_info.modified_micros // 1000 * 1000,
        }

    def fetch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _BLOCKS_PER_BATCH):
                chunk = batch.slice(offset, _BLOCKS_PER_BATCH)
                block_requests = chunk.select(
                    ["source_key", "size_bytes", "block_start"]
                ).to_pylist()
                result_batch = pa.RecordBatch.from_pylist(
                    for_each(root, fetch_block, block_requests), arrow_schema
                )
                names = chunk.schema.names + result_batch.schema.names
                yield pa.record_batch(chunk.columns + result_batch.columns, names=names)

    last_byte = F.greatest(F.col("size_bytes") - 1, F.lit(0))
    block_starts = F.sequence(F.lit(0), last_byte, F.lit(block_bytes))
    blocks = files.withColumn("block_start", F.explode(block_starts))
    lines = F.split(
        F.replace(F.col("block_text").cast("string"), F.lit("\r"), F.lit("\n")), "\n"
    )
    landed_at = F.timestamp_micros("modified_micros").alias("landed_at")
    return (
        blocks.repartition(tasks, "source_key", "block_start")
        .mapInArrow(fetch_batches, StructType([*blocks.schema, *fetched_schema]))
        .select(*files.columns, landed_at, F.explode(lines).alias("line"))
        .where(~is_blank("line"))
    )


def _read_block(root: Folder, key: str, start: int, stop: int | None) -> bytes:
    """Read a byte range with its offsets advanced to line boundaries, excluding the header."""
    filesystem, path = root.locate(key)
    with filesystem.open_input_file(path) as file:
        aligned_start = _find_line_end(file, start) if start else 0
        aligned_stop = file.size() if stop is None else _find_line_end(file, stop)
        text = _read_bytes_at(file, aligned_start, aligned_stop - aligned_start)
        preceding_offsets = range(0, aligned_start, _PEEK_BYTES)
        preceding_chunks = (
            _read_bytes_at(file, offset, min(_PEEK_BYTES, aligned_start - offset))
            for offset in preceding_offsets
        )
        return (
            text
            if any(map(_NON_BLANK_PATTERN.search, preceding_chunks))
            else text[_HEADER_PATTERN.match(text).end() :]
        )


def _read_bytes_at(file: pa.NativeFile, offset: int, length: int) -> bytes:
    data = file.read_at(length, offset)
    return data if offset else data.removeprefix(BOM_UTF8)


def _find_line_end(file: pa.NativeFile, start_offset: int) -> int:
    for offset in range(start_offset, file.size(), _PEEK_BYTES):
        if match := _LINE_END_PATTERN.search(file.read_at(_PEEK_BYTES, offset)):
            return offset + match.start()
    return file.size()
