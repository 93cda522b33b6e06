"""Context managers for temporary Spark config overrides and failure injection in tests."""

from contextlib import contextmanager
from unittest import mock

import pytest

from reelshelf.sources.snapshots import Snapshot

MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "5",
}


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def stopped_at_publish(when=lambda snapshot: True, afterwards: bool = False):
    """Inject a failure at the first publish matching `when` and assert that the block raises.

    The failure occurs just before the publish, or just after it if `afterwards` is true.
    """
    original_publish = Snapshot.publish

    def failing_publish(snapshot, **metadata):
        should_fail = when(snapshot)
        if afterwards or not should_fail:
            original_publish(snapshot, **metadata)
        if should_fail:
            raise RuntimeError("stopped by the test")
        return snapshot

    with mock.patch.object(Snapshot, "publish", failing_publish):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
