import pytest

from loglake.operators import joins, skew
from loglake.session import sql_settings


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Disable broadcasting so size-aware joins shuffle, as on a production-scale corpus.

    Sample every row so that hot keys are detected and salted even in small datasets.
    """
    monkeypatch.setattr(skew, "_SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield
