"""Test concurrent job submission."""

from threading import Event

import pytest

from tillbook.session import MAX_CONCURRENT_JOBS, run_with_dependencies


def test_job_waits_only_for_its_dependencies(spark):
    child_done = Event()

    def job(item, futures):
        if item == "slow":
            return child_done.wait(timeout=30)
        if item == "child":
            item = f"child of {futures['parent'].result()}"
            child_done.set()
        return item

    results = run_with_dependencies(spark, job, ["slow", "parent", "child"])
    assert results == {"slow": True, "parent": "parent", "child": "child of parent"}


def test_dependency_chain_longer_than_pool_size_does_not_deadlock(spark):
    last_index = 3 * MAX_CONCURRENT_JOBS
    sums = run_with_dependencies(
        spark,
        lambda n, futures: n and n + futures[n - 1].result(),
        range(last_index + 1),
    )
    assert sums[last_index] == sum(range(last_index + 1))


def test_failure_propagates_through_dependent_jobs(spark):
    with pytest.raises(ZeroDivisionError):
        run_with_dependencies(
            spark, lambda n, futures: futures[0].result() if n else 1 / n, range(3)
        )
