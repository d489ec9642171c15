"""Compare every batch job that has a SQL equivalent with DuckDB on dirty and sample data."""

import pytest
from pyspark.sql.functions import expr
from tillbook.workspace import materialize, stage

UNWANTED_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas")


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame that a test writes or checkpoints.

    Reading the data back truncates the lineage, so these plans would otherwise be hidden.
    """
    plans, dataframe_cls = [], type(spark.range(0))

    def capture_plan(method):
        def wrapper(df):
            plans.append(get_physical_plan(df))
            return method(df)

        return wrapper

    monkeypatch.setattr(
        dataframe_cls, "write", property(capture_plan(dataframe_cls.write.fget))
    )
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", capture_plan(dataframe_cls.checkpoint)
    )
    return plans


@pytest.mark.parametrize("keep", [stage, materialize])
def test_plan_is_captured_before_materialization(spark, stored_plans, keep):
    stored_df = keep(
        spark.range(3).toDF("a").join(spark.range(3).toDF("b"), expr("a < b"))
    )
    assert [
        "NestedLoopJoin" in plan
        for plan in (*stored_plans, get_physical_plan(stored_df))
    ] == [True, False]
