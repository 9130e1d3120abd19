"""Plan destination object keys without modifying any files."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.functions.keys import LANDING_PREFIX, archive_key, landing_key
from loglake.operators.skew import with_group_aggregates


def plan_landing_keys(
    sources_df: DataFrame, upload_time: datetime, landing_prefix: str = LANDING_PREFIX
) -> DataFrame:
    """Add a ``target_key`` for each ``source_path``, and its file count as ``files_with_key``.

    The key omits directories, so files with the same name on different hosts collide.
    """
    plan_df = sources_df.withColumn(
        "target_key", landing_key("source_path", upload_time, landing_prefix)
    )
    return with_group_aggregates(
        plan_df, ["target_key"], {"files_with_key": F.count("*")}
    )


def plan_archive_keys(objects_df: DataFrame) -> DataFrame:
    """Map each distinct ``object_key`` to its current or planned archive key."""
    keys_df = objects_df.select("object_key").distinct()
    return keys_df.withColumn("archive_key", archive_key("object_key"))
