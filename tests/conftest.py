"""Shared pytest fixtures."""

import pytest

from tests.made_up import make_dirty_dataset, make_small_dataset
from tests.support import create_local_session, write_extracts
from tillbook.session import create_child_session
from tillbook.sources.files import Location


class Stopped(Exception):
    """Raised to simulate a killed job."""


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def cluster_like(spark):
    """A session that mimics large-scale query plans: no auto-broadcast joins, many small tasks."""
    session = create_child_session(spark)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    return session


@pytest.fixture(scope="session")
def shop(tmp_path_factory):
    """Extracts of a clean retail dataset, small enough to verify by hand."""
    return write_extracts(tmp_path_factory.mktemp("shop"), make_small_dataset())


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    """Multi-file extracts with nulls, duplicates, ties, extreme values and skewed keys."""
    return write_extracts(
        tmp_path_factory.mktemp("messy"), make_dirty_dataset(seed=1), files=3
    )


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a function that fails one commit under a directory, after its tables are written."""

    def inject_failure(folder, skipping=0):
        original_create_text = Location.create_text
        failure_schedule = [False] * skipping + [True]

        def failing_create_text(location, text):
            if (
                str(location).startswith(str(folder))
                and failure_schedule
                and failure_schedule.pop(0)
            ):
                raise Stopped
            original_create_text(location, text)

        monkeypatch.setattr(Location, "create_text", failing_create_text)
        return Stopped

    return inject_failure
