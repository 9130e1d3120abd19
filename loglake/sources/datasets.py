"""Readers for lake exports: directories with one ``<table>.parquet`` dataset per table.

``app_logs``
    Raw log rows, each with the ``source_key`` and ``landed_at`` of its source file.
``landing_objects``, ``archive_objects``
    Files in each zone: ``object_key``, ``last_modified`` and the text in ``content``.
``source_files``
    Files on the source hosts: ``source_path``, ``modified_at`` and ``content``.
``poll_runs``
    Poll run history: ``poll_id``, ``polled_at`` and ``exit_code``.
``landing_listings``
    Files listed per run: ``poll_id``, ``object_key``, ``size_bytes``, ``last_modified``, ``etag``.
"""

from pyspark.sql import DataFrame, SparkSession

from loglake.sources.objects import ExportedObjects, Objects


def read_dataset(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one table from an export."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported log rows."""
    return read_dataset(spark, data_dir, "app_logs")


def read_landing(spark: SparkSession, data_dir: str) -> Objects:
    """Read the exported landing objects: all files outside the archive and the tables."""
    return ExportedObjects(read_dataset(spark, data_dir, "landing_objects"))


def read_archive(spark: SparkSession, data_dir: str) -> Objects:
    """Read the exported archive objects."""
    return ExportedObjects(read_dataset(spark, data_dir, "archive_objects"))


def read_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the poll run history."""
    return read_dataset(spark, data_dir, "poll_runs")


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing zone listings recorded by past poll runs."""
    return read_dataset(spark, data_dir, "landing_listings")
