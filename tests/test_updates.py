"""Tests for jobs on a loaded store: layout, validated merges, quarantine release, republishing."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.made_up import make_payload, record, make_small_dataset
from tests.support import (
    assert_matches_sql,
    collect_tuples,
    write_extracts,
)
from tillbook.analytics.estimates import sampled_revenue_preview
from tillbook.analytics.questions import run_sql
from tillbook.analytics.stock import supplier_reorder_plan
from tillbook.analytics.stores import store_payroll_productivity
from tillbook.model import MODEL
from tillbook.plans import duckdb_sql as sql
from tillbook.plans import updates
from tillbook.plans.layout import write_clustered
from tillbook.plans.merge import upsert_orders
from tillbook.quality.checks import check_foreign_keys
from tillbook.quality.intake import conform_feed_types
from tillbook.sources.store import Store

STAFF_RECORDS = [
    record(1, "employees", make_payload("employees")),
    record(2, "suppliers", make_payload("suppliers")),
    record(3, "employees", make_payload("employees", "employee_id")),
]


def test_skewed_order_is_split_across_files(cluster_like, tmp_path):
    lines_df = cluster_like.range(9000).selectExpr(
        "id AS line_id", "if(id < 6000, 7, id) AS order_id"
    )
    with Store(cluster_like, str(tmp_path)).change() as txn:
        hot_key_df = txn.arrange("order_lines", lines_df).filter("order_id = 7")
    assert hot_key_df.selectExpr("input_file_name()").distinct().count() >= 5


def test_foreign_key_check_reports_missing_tables(spark, tmp_path):
    extracts = {name: rows for name, rows in make_small_dataset().items() if rows}
    with pytest.raises(ValueError, match="employees"):
        check_foreign_keys(spark, write_extracts(tmp_path, extracts))


def test_merge_and_quarantine_release_match_reference_sql(spark, messy, tmp_path):
    target = str(tmp_path)
    assert_matches_sql(
        updates.merge_incoming_rows(spark, messy, target), messy, sql.MERGE_OUTCOMES
    )
    release_outcomes_df = updates.release_from_quarantine(spark, messy, target)
    assert assert_matches_sql(release_outcomes_df, messy, sql.RELEASE_OUTCOMES) > 0
    store = Store(spark, target)
    for name, spec in MODEL.items():
        assert store.read(name).schema == spec.schema
        assert_matches_sql(
            store.read(name)[spec.columns], messy, sql.UPDATED_TABLES[name]
        )
