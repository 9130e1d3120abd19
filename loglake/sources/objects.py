"""Log file collections for audits, backed by either lake storage or an exported table."""

import re
from abc import ABC, abstractmethod
from codecs import BOM_UTF8
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.functions.csv_text import is_blank, parse_log_fields
from loglake.functions.keys import is_visible_csv
from loglake.operators.skew import lookup_join
from loglake.session import materialize, get_shuffle_partitions
from loglake.sources.lines import read_data_lines
from loglake.sources.manifests import list_files, map_files, with_sha256
from loglake.sources.storage import Folder

# Matches an optional byte order mark and any blank lines before the header.
_PREAMBLE_PATTERN = r"\A\x{FEFF}?+(?:[\x00-\x20]*[\r\n])?+"
_HEADER_PATTERN = _PREAMBLE_PATTERN + r"([\x00-\x20]*+[^\r\n]+)"
# Matches the next block of up to 65,536 characters, extended to the end of its last line.
_BLOCK_PATTERN = rf"(?s)(?:{_PREAMBLE_PATTERN})?(.{{0,65536}}+[^\r\n]*+)"
_LINES_PER_BATCH = 10_000


class Objects(ABC):
    """Interface for querying a set of files. A file's header is its first non-blank line."""

    @abstractmethod
    def where(self, condition: Column) -> "Objects":
        """Filter the files by a condition on ``object_key``."""

    @abstractmethod
    def where_header(self, predicate: Callable[[Column], Column]) -> "Objects":
        """Filter the files by a predicate on their header."""

    @abstractmethod
    def listing(self) -> DataFrame:
        """Return ``object_key``, ``size_bytes`` and ``last_modified`` for each file."""

    @abstractmethod
    def digests(self) -> DataFrame:
        """Return the listing with an added ``sha256`` column."""

    @abstractmethod
    def headers(self) -> DataFrame:
        """Return ``object_key`` and ``header``, which is null for empty or blank files."""

    @abstractmethod
    def data_lines(self) -> DataFrame:
        """Return ``source_key`` and ``line``, excluding blank lines and headers."""

    @abstractmethod
    def lines(self, layout: Callable[[Column], Column]) -> DataFrame:
        """Return headers and data lines as ``source_key``, ``line``, ``is_header`` and ``layout``.

        ``layout`` is computed from the header, once per file.
        """

    def rows(self) -> DataFrame:
        """Parse the data lines, returning ``source_key`` and the five typed log columns."""
        return self.data_lines().select("source_key", parse_log_fields("line"))


class ExportedObjects(Objects):
    """Files backed by a DataFrame of ``object_key``, ``last_modified`` and ``content``."""

    def __init__(self, objects: DataFrame):
        self._objects = objects

    def where(self, condition: Column) -> Objects:
        return ExportedObjects(self._objects.where(condition))

    def where_header(self, predicate: Callable[[Column], Column]) -> Objects:
        return self.where(predicate(self._header()))

    def listing(self) -> DataFrame:
        return self.digests().drop("sha256")

    def digests(self) -> DataFrame:
        return self._objects.select(
            "object_key",
            F.octet_length("content").cast("long").alias("size_bytes"),
            "last_modified",
            F.sha2("content", 256).alias("sha256"),
        )

    def headers(self) -> DataFrame:
        return self._objects.select("object_key", self._header().alias("header"))

    def data_lines(self) -> DataFrame:
        lines = self.lines(layout=lambda header: header)
        return lines.where(~F.col("is_header")).select("source_key", "line")

    def lines(self, layout: Callable[[Column], Column]) -> DataFrame:
        files = self._objects.withColumn("header", self._header())
        blocks = files.withColumn("layout", layout(F.col("header"))).select(
            F.col("object_key").alias("source_key"),
            "layout",
            F.posexplode(F.regexp_extract_all("content", F.lit(_BLOCK_PATTERN))).alias(
                "block", "text"
            ),
        )
        # Split on a single literal character to avoid regex matching. CRLF produces blank lines.
        block_lines = F.split(F.replace("text", F.lit("\r"), F.lit("\n")), "\n")
        is_header = (F.col("block") == 0) & (F.col("index") == 0)
        # Parsing is expensive, so repartition a large file's blocks first. The partition count is
        # explicit because Spark would underestimate the work from the small compressed size.
        return (
            blocks.repartition(
                get_shuffle_partitions(blocks.sparkSession), "source_key", "block"
            )
            .select("*", F.posexplode(block_lines).alias("index", "line"))
            .where(~is_blank("line"))
            .select("source_key", "line", is_header.alias("is_header"), "layout")
        )

    @staticmethod
    def _header() -> Column:
        return F.nullif(F.regexp_extract("content", _HEADER_PATTERN, 1), F.lit(""))


class StoredObjects(Objects):
    """Files listed in a manifest and read directly from storage under ``prefix`` in ``root``."""

    def __init__(self, root: Folder, prefix: str, files: DataFrame):
        self._root = root
        self._prefix = prefix
        self._files = files

    @classmethod
    def below(cls, spark: SparkSession, root: Folder, prefix: str) -> "StoredObjects":
        """Return all files currently under a prefix, such as a lake's landing zone."""
        return cls(root, prefix, list_files(spark, root, prefix))

    def where(self, condition: Column) -> Objects:
        return StoredObjects(self._root, self._prefix, self._files.where(condition))

    def where_header(self, predicate: Callable[[Column], Column]) -> Objects:
        files = self._with_header().where(predicate(F.col("header"))).drop("header")
        return StoredObjects(self._root, self._prefix, materialize(files))

    def listing(self) -> DataFrame:
        return self._files

    def digests(self) -> DataFrame:
        return with_sha256(self._files, self._root)

    def headers(self) -> DataFrame:
        return self._with_header().select("object_key", "header")

    def data_lines(self) -> DataFrame:
        root = self._root
        is_readable = is_visible_csv("object_key", self._prefix)

        def read_skipped_files(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for key in (
                key for batch in batches for key in batch["object_key"].to_pylist()
            ):
                lines = islice(_iter_non_blank_lines(root, key), 1, None)
                while chunk := list(islice(lines, _LINES_PER_BATCH)):
                    yield pa.record_batch(
                        {"source_key": [key] * len(chunk), "line": chunk}
                    )

        # The Spark scan skips hidden and non-CSV files, so read those directly on the executors.
        lines = read_data_lines(root, self._files.where(is_readable))
        return lines.union(
            self._files.where(~is_readable).mapInArrow(read_skipped_files, lines.schema)
        )

    def lines(self, layout: Callable[[Column], Column]) -> DataFrame:
        headers = self.headers().dropna().toDF("source_key", "line")
        headers = materialize(
            headers.withColumns(
                {"is_header": F.lit(True), "layout": layout(F.col("line"))}
            )
        )
        data_lines = self.data_lines().withColumn("is_header", F.lit(False))
        layouts = headers.select("source_key", "layout")
        return headers.unionByName(lookup_join(data_lines, layouts, ["source_key"]))

    def _with_header(self) -> DataFrame:
        root = self._root

        def read_header(file: dict) -> dict:
            return {"header": _read_first_non_blank_line(root.read(file["object_key"]))}

        return map_files(self._files, root, read_header, "header string")


def _iter_non_blank_lines(root: Folder, key: str) -> Iterator[str]:
    """Yield a file's non-blank lines with line endings stripped."""
    for index, line in enumerate(root.lines(key)):
        line = line if index else line.removeprefix(BOM_UTF8)
        if max(line, default=0) > 0x20:
            yield line.rstrip(b"\r\n").decode(errors="replace")


def _read_first_non_blank_line(chunks: Iterable[bytes]) -> str | None:
    """Return the first non-blank line, or None, consuming only as many chunks as needed."""
    buffer, line = b"", None
    for chunk in chunks:
        buffer += chunk
        text = buffer.removeprefix(BOM_UTF8)
        line, line_ending = re.match(
            rb"(?:[\x00-\x20]*[\r\n])?([^\r\n]*)([\r\n]?)", text
        ).groups()
        if line_ending:
            break
    return line.decode(errors="replace") if line and max(line) > 0x20 else None
