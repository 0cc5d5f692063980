import pytest

from ordermill.operators import hot_keys
from ordermill.sources import scratch
from tests.builders import settings


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark, monkeypatch):
    """Run a test twice: with broadcast joins, and with shuffle joins where only a few hot keys are broadcast."""
    if request.param == "broadcast":
        yield
        return
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(hot_keys, "HOT_ROWS", 8)
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, shuffle_join_conf):
        yield


@pytest.fixture(scope="session")
def sample(data_root):
    return data_root / "sf0.01"
