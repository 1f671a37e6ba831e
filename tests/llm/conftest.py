"""Fixtures that force small inputs through the code paths used for large inputs."""

from __future__ import annotations

import pytest

from tallyhouse.llm.frames import BROADCAST_LIMIT_SETTING


@pytest.fixture
def as_if_large(spark, small_groups):
    """Disable broadcast joins and lower the hot-key threshold to 20 rows."""
    settings = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
