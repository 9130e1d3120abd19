"""The layout of a lake: its zones and tables under one root URI."""

import json
import os
from collections.abc import Mapping

from pyarrow import fs
from pyspark.sql.types import LongType, StructField, StructType

from loglake.functions.keys import ARCHIVE_PREFIX, LANDING_PREFIX
from loglake.schema import DELIVERY_SCHEMA, PROCESSED_SCHEMA
from loglake.sources.storage import WORK_PREFIX, Folder
from loglake.sources.tables import Table

TABLE_PREFIX = "processed/"
SUPERSEDED_PREFIX = "archive/superseded/"

_STREAM_PREFIX = f"{WORK_PREFIX}streams/"


class Lake:
    """A landing zone, an archive and the tables derived from them.

    ``root`` is a local path or a ``file:``, ``hdfs:``, ``s3a:``, ``gs:`` or ``abfss:`` URI that
    every executor can access. ``settings``, such as ``fs.s3a.access.key``, and ``filesystem``
    configure that access; see :class:`~loglake.sources.storage.Folder`.
    """

    def __init__(
        self,
        root: str | os.PathLike,
        landing: str = LANDING_PREFIX,
        archive: str = ARCHIVE_PREFIX,
        settings: Mapping[str, str] | None = None,
        filesystem: fs.FileSystem | None = None,
    ):
        self.root = Folder(root, settings, filesystem)
        self.landing = landing.strip("/") + "/"
        self.archive = archive.strip("/") + "/"
        if self.landing.startswith(self.archive) or self.archive.startswith(
            self.landing
        ):
            raise ValueError(
                "The landing zone and the archive must not contain each other."
            )

    def __repr__(self) -> str:
        return f"Lake({self.root.uri()!r})"

    def table(
        self,
        name: str,
        schema: StructType | str,
        partition_by: str | None = None,
        sort_by: str | None = None,
        journal: str | None = None,
    ) -> Table:
        """Define the table ``processed/<name>``. Tables sharing a ``journal`` commit together."""
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return Table(
            self.root,
            TABLE_PREFIX + name,
            fields,
            journal or name,
            partition_by,
            sort_by,
        )

    @property
    def processed(self) -> Table:
        """Cleaned log rows, partitioned by status code."""
        return self.table("logs_parquet", PROCESSED_SCHEMA, "status_code", "timestamp")

    @property
    def loads(self) -> Table:
        """One row per delivery loaded into the processed table, with its size if known."""
        metric_fields = [
            StructField(name, LongType()) for name in ("size_bytes", "rows_written")
        ]
        schema = StructType([*DELIVERY_SCHEMA, *metric_fields])
        return self.table(
            "loads", schema, sort_by="landed_at", journal=self.processed.journal
        )

    def checkpoint(self, stream: str) -> str:
        """Return the checkpoint location of the named stream."""
        return self.root.uri(_STREAM_PREFIX + stream)

    def listings(self, stream: str) -> str:
        """Return the prefix of the saved manifests that the named stream reads."""
        return f"{_STREAM_PREFIX}{stream}.listings/"

    def stream_id(self, stream: str) -> str:
        """Return the Spark query id of a started stream. It changes only with a new checkpoint."""
        return json.loads(self.root.read_note(f"{_STREAM_PREFIX}{stream}/metadata"))[
            "id"
        ]
