"""File operations by key under a root URI, for shared disks, HDFS and object stores.

Spark cannot copy or move raw files, so tasks use ``pyarrow.fs`` instead.
"""

import hashlib
import os
import re
import uuid
from collections.abc import Container, Iterable, Iterator, Mapping
from contextlib import suppress
from typing import NamedTuple
from urllib.parse import quote

from pyarrow import fs

WORK_PREFIX = "_work/"

# Hadoop's default filesystem for file: paths writes sidecar checksum files, which go stale when
# files are moved and make names containing a colon unreadable. Other schemes ignore these options.
FILE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

GLOB_CHARACTER_PATTERN = re.compile(r"[\\*?\[\]{}]")

_URI_PATTERN = re.compile(r"([A-Za-z][A-Za-z0-9+.-]*):(?://([^/]*))?(/.*)?", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_SCHEMES_WITH_FOLDERS = ("file", "hdfs", "viewfs")
_CHUNK_BYTES = 1 << 20

# Maps Hadoop S3A config keys to pyarrow S3FileSystem arguments.
_S3_SETTINGS = {
    "fs.s3a.access.key": "access_key",
    "fs.s3a.secret.key": "secret_key",
    "fs.s3a.session.token": "session_token",
    "fs.s3a.assumed.role.arn": "role_arn",
    "fs.s3a.endpoint": "endpoint_override",
    "fs.s3a.endpoint.region": "region",
}


class ListingEntry(NamedTuple):
    """Metadata for a file or directory in a listing."""

    object_key: str
    size_bytes: int | None
    modified_micros: int | None
    is_folder: bool


class Folder:
    """A storage root. Keys are literal paths relative to it.

    ``settings`` are Hadoop options applied to every Spark read and write under this root. The S3
    options also configure the pyarrow client used to list and copy files. For other stores the
    client uses its defaults, unless a preconfigured ``filesystem`` is provided.
    """

    def __init__(
        self,
        location: str | os.PathLike,
        settings: Mapping[str, str] | None = None,
        filesystem: fs.FileSystem | None = None,
    ):
        location = os.fspath(location)
        if not location:
            raise ValueError("A location is required.")
        uri = _URI_PATTERN.fullmatch(location)
        scheme, authority, path = (
            uri.groups("") if uri else ("file", "", os.path.abspath(location))
        )
        self.scheme = scheme
        self.authority = authority
        self.path = re.sub("/+", "/", path).rstrip("/")
        self.renames_folders = scheme in _SCHEMES_WITH_FOLDERS
        self.spark_options = {**FILE_OPTIONS, **(settings or {})}
        if settings:
            # A cached client would keep the settings of the first caller to use this store.
            self.spark_options[f"fs.{scheme}.impl.disable.cache"] = "true"
        self._filesystem = filesystem
        self._connection: tuple[fs.FileSystem, str] | None = None

    def __getstate__(self) -> dict:
        """Exclude the connection from pickling so each task connects with its own credentials."""
        return {**self.__dict__, "_connection": None}

    def uri(self, key: str = "") -> str:
        """Return the URI of a key for Spark writers."""
        return f"{self.scheme}://{self.authority}{self.path}/{key}".rstrip("/")

    def read_path(self, key: str = "") -> str:
        """Return the URI of a key for Spark readers, with glob characters escaped."""
        return GLOB_CHARACTER_PATTERN.sub(r"\\\g<0>", self.uri(key))

    def locate(self, key: str) -> tuple[fs.FileSystem, str]:
        """Resolve a key to a pyarrow filesystem and path."""
        if ".." in key.split("/"):
            raise ValueError(f"The key {key!r} points outside {self.uri()}.")
        if self._connection is None:
            self._connection = self._connect()
        filesystem, base = self._connection
        return filesystem, f"{base}/{key}".rstrip("/") or "/"

    def _connect(self) -> tuple[fs.FileSystem, str]:
        scheme = _ARROW_SCHEMES.get(self.scheme, self.scheme)
        options = self.spark_options
        base = self.path if self.renames_folders else self.authority + self.path
        s3_kwargs = {
            arg: options[name] for name, arg in _S3_SETTINGS.items() if name in options
        }
        if self._filesystem is not None:
            return self._filesystem, base
        if scheme == "s3" and s3_kwargs:
            return fs.S3FileSystem(**s3_kwargs), base
        filesystem, base = fs.FileSystem.from_uri(
            f"{scheme}://{self.authority}{quote(self.path)}/"
        )
        return filesystem, base.rstrip("/")

    def stat(self, key: str) -> ListingEntry | None:
        """Return the metadata for a key, or None if it does not exist."""
        filesystem, path = self.locate(key)
        info = filesystem.get_file_info(path)
        return (
            None
            if info.type == fs.FileType.NotFound
            else _entry_from_file_info(key, info)
        )

    def exists(self, key: str) -> bool:
        return self.stat(key) is not None

    def entries(self, key: str = "") -> Iterator[ListingEntry]:
        """List a directory non-recursively, yielding nothing if it does not exist.

        Mounted directories are listed lazily. For other stores, pyarrow fetches the full listing.
        """
        filesystem, path = self.locate(key)
        prefix = key.rstrip("/") + "/" if key else ""
        if isinstance(filesystem, fs.LocalFileSystem):
            yield from _list_mounted_entries(path, prefix)
            return
        for info in filesystem.get_file_info(
            fs.FileSelector(path, allow_not_found=True)
        ):
            yield _entry_from_file_info(prefix + info.base_name, info)

    def walk(self, key: str = "", skip: Container[str] = ()) -> Iterator[ListingEntry]:
        """Recursively list the files in a directory, excluding the prefixes in ``skip``."""
        for entry in self.entries(key):
            if not entry.is_folder:
                yield entry
            elif f"{entry.object_key}/" not in skip:
                yield from self.walk(entry.object_key, skip)

    def read(self, key: str) -> Iterator[bytes]:
        """Yield a file's raw bytes in bounded chunks, without decompressing."""
        filesystem, path = self.locate(key)
        with filesystem.open_input_stream(path, compression=None) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                yield chunk

    def lines(self, key: str) -> Iterator[bytes]:
        """Yield a file's lines, preserving line endings (LF, CRLF or CR)."""
        remainder = b""
        for chunk in self.read(key):
            *complete_lines, remainder = (remainder + chunk).splitlines(keepends=True)
            yield from complete_lines
        if remainder:
            yield remainder

    def sha256(self, key: str) -> str:
        digest = hashlib.sha256()
        for chunk in self.read(key):
            digest.update(chunk)
        return digest.hexdigest()

    def write(self, key: str, chunks: Iterable[bytes]) -> None:
        """Write a file atomically.

        Object stores expose an upload only on completion, so new keys there are written directly.
        """
        direct_write = self.scheme not in _SCHEMES_WITH_FOLDERS and not self.exists(key)
        upload_key = key if direct_write else f"{WORK_PREFIX}uploads/{uuid.uuid4().hex}"
        filesystem, path = self._prepare(upload_key)
        try:
            with filesystem.open_output_stream(
                path, None, buffer_size=_CHUNK_BYTES
            ) as stream:
                for chunk in chunks:
                    stream.write(chunk)
            if not direct_write:
                self.move(upload_key, key)
        except BaseException:
            if self.exists(upload_key):
                filesystem.delete_file(path)
            raise

    def read_note(self, key: str) -> bytes | None:
        """Return the contents of a small file, or None if it does not exist."""
        return b"".join(self.read(key)) if self.exists(key) else None

    def write_note(self, key: str, content: bytes) -> None:
        """Write a small file in place."""
        filesystem, path = self._prepare(key)
        with filesystem.open_output_stream(path, compression=None) as stream:
            stream.write(content)

    def move(self, source: str, target: str) -> None:
        """Move a file to a new key. Repeating a completed move is a no-op.

        This is a single rename where supported. Object stores copy the object and delete the
        source once the copy is complete.
        """
        filesystem, target_path = self._prepare(target)
        try:
            filesystem.move(self.locate(source)[1], target_path)
        except OSError:
            if self.exists(source) or not self.exists(target):
                raise

    def _prepare(self, key: str) -> tuple[fs.FileSystem, str]:
        filesystem, path = self.locate(key)
        if self.scheme in _SCHEMES_WITH_FOLDERS:
            filesystem.create_dir(path.rpartition("/")[0])
        return filesystem, path


def _list_mounted_entries(path: str, prefix: str) -> Iterator[ListingEntry]:
    with suppress(FileNotFoundError), os.scandir(path) as entries:
        for entry in entries:
            with suppress(FileNotFoundError):
                status, is_folder = entry.stat(), entry.is_dir()
                size = None if is_folder else status.st_size
                yield ListingEntry(
                    prefix + entry.name, size, status.st_mtime_ns // 1000, is_folder
                )


def _entry_from_file_info(key: str, info: fs.FileInfo) -> ListingEntry:
    modified_micros = None if info.mtime_ns is None else info.mtime_ns // 1000
    return ListingEntry(
        key, info.size, modified_micros, info.type == fs.FileType.Directory
    )
