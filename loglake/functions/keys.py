"""Column expressions for object keys: paths relative to the lake root, never URL-encoded."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default zone prefixes, and the format of the timestamp added to a file name on landing.
LANDING_PREFIX = "raw/logs/"
ARCHIVE_PREFIX = "archive/logs/"
STAMP_FORMAT = "%Y%m%d_%H%M%S"

_EXTENSION_PATTERN = r"(?s)^\.*[^.].*(\.[^.]*)\z"
_STAMP_SUFFIX_PATTERN = r"_([0-9]{8}_[0-9]{6})\.csv\z"


def file_name(path: Column | str) -> Column:
    """Return the part of a path after its last slash."""
    return F.substring_index(path, "/", -1)


def landing_key(
    path: Column | str, stamp: datetime, landing: str = LANDING_PREFIX
) -> Column:
    """Map ``dir/name.ext`` to ``raw/logs/name_<stamp>.ext``.

    The extension starts at the last dot of the name. Leading dots are ignored, so ``.hidden``
    and ``plain`` just get the timestamp appended.
    """
    name = file_name(path)
    extension = F.regexp_extract(name, _EXTENSION_PATTERN, 1)
    stem = F.left(name, F.length(name) - F.length(extension))
    return F.concat(F.lit(landing), stem, F.lit(f"_{stamp:{STAMP_FORMAT}}"), extension)


def archive_key(
    key: Column | str, landing: str = LANDING_PREFIX, archive: str = ARCHIVE_PREFIX
) -> Column:
    """Replace the first landing prefix in a key, if any, with the archive prefix."""
    return _replace_first(key, landing, archive)


def original_landing_key(
    key: Column | str, landing: str = LANDING_PREFIX, archive: str = ARCHIVE_PREFIX
) -> Column:
    """Return the key that an archived file had in the landing zone."""
    return _replace_first(key, archive, landing)


def _replace_first(text: Column | str, old: str, new: str) -> Column:
    text = F.col(text) if isinstance(text, str) else text
    position = F.instr(text, old)
    return F.when(
        position > 0, F.overlay(text, F.lit(new), position, len(old))
    ).otherwise(text)


def is_csv_in(key: Column | str, zone: str = LANDING_PREFIX) -> Column:
    """True for the files a run lists: ``.csv`` at any depth in a zone, including hidden files."""
    return F.startswith(key, F.lit(zone)) & F.endswith(key, F.lit(".csv"))


def is_nested(key: Column | str, zone: str = LANDING_PREFIX) -> Column:
    """True for keys in a subfolder of the zone."""
    return F.locate("/", key, len(zone) + 1) > 0


def is_hidden(key: Column | str, zone: str = LANDING_PREFIX) -> Column:
    """True if a folder or file name below the zone prefix starts with ``_`` or a dot."""
    subpath = F.substr(key, F.lit(len(zone)))
    return subpath.contains("/_") | subpath.contains("/.")


def is_visible_csv(key: Column | str, zone: str = LANDING_PREFIX) -> Column:
    """True for the files that incremental jobs read: not hidden, at any depth."""
    return is_csv_in(key, zone) & ~is_hidden(key, zone)


def is_batch_input(key: Column | str, zone: str = LANDING_PREFIX) -> Column:
    """True for the files that the batch job reads: not hidden, at the top level of the zone."""
    return is_visible_csv(key, zone) & ~is_nested(key, zone)


def feed_name(key: Column | str) -> Column:
    """Return the file name with its ``_<stamp>.csv`` suffix removed, if present."""
    return F.regexp_replace(file_name(key), _STAMP_SUFFIX_PATTERN, "")


def key_stamp(key: Column | str) -> Column:
    """Parse the timestamp in a landing key as UTC; return null if it is missing or invalid."""
    stamp = F.nullif(F.regexp_extract(key, _STAMP_SUFFIX_PATTERN, 1), F.lit(""))
    return F.try_to_timestamp(F.concat(stamp, F.lit("Z")), F.lit("yyyyMMdd_HHmmssX"))
