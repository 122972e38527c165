from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from ripeness.operators import scratch


@pytest.fixture
def shuffling_spark(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> SparkSession:
    """Return a session with the broadcast thresholds disabled to force shuffle joins."""
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
