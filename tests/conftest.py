import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from loglake import Lake
from tests.awkward import write_edge_case_export, write_export


@pytest.fixture(scope="session")
def spark():
    session = (
        # Retry a failed task once to mimic cluster behavior.
        SparkSession.builder.master("local[*,2]")
        # Reuse generated code across the many short jobs that the tests run.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Results must not depend on the session time zone, so test with an unusual one.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def export(request, data_root, tmp_path_factory) -> str:
    """Return the path to the sample, edge-case or empty export."""
    if request.param == "sample":
        return str(data_root / "sf0.01")
    export_dir = tmp_path_factory.mktemp(request.param)
    return (
        write_edge_case_export(export_dir)
        if request.param == "awkward"
        else write_export(export_dir)
    )


@pytest.fixture
def lake(tmp_path) -> Lake:
    """Return an empty lake whose root path needs both URL encoding and glob escaping."""
    return Lake(tmp_path / "the lake [100%] ç+")
