"""Test load and report outputs, including interrupted and repeated runs."""

import shutil
from pathlib import Path

import pytest

from tests.made_up import make_payload, record, make_small_dataset, make_valid_row
from tests.support import format_rows, collect_tuples, write_extracts
from tillbook.analytics.indicators import total_net_revenue
from tillbook.plans.merge import upsert_orders
from tillbook.plans.report import load_and_publish, publish_report
from tillbook.quality.checks import check_foreign_keys
from tillbook.sources.store import Store

EXPECTED_MARGINS = "Home,-13.95,-138.81; Promo,-4.00,None; Tech,331.25,40.83"


def list_files_recursively(folder):
    return {file for file in Path(folder).rglob("*") if file.is_file()}


@pytest.fixture(scope="module")
def spoiled(tmp_path_factory):
    """Write the small dataset with an invalid customer and duplicate line and inventory keys."""
    tables = make_small_dataset()
    tables["customers"][0]["segment"] = "vip"
    tables["order_lines"] += [tables["order_lines"][3]] * 2
    tables["inventory"].append(make_valid_row("inventory", on_hand=-1))
    return write_extracts(tmp_path_factory.mktemp("spoiled"), tables)


@pytest.fixture(scope="module")
def unrelated(tmp_path_factory):
    """Write the small dataset with conflicting rows for one order ID and an orphaned payment."""
    tables = make_small_dataset()
    tables["sales_orders"].append(make_valid_row("sales_orders", order_id=1))
    tables["payments"].append(make_valid_row("payments", payment_id=2, order_id=99))
    return write_extracts(tmp_path_factory.mktemp("unrelated"), tables)


def test_resumed_run_skips_completed_stages(spark, shop, tmp_path, stop_at_commit):
    target_path = str(tmp_path / "target")
    report_path = str(tmp_path / "report")

    def run_pipeline():
        return format_rows(
            load_and_publish(spark, shop, target_path, report_path).orderBy(
                "department"
            )
        )

    with pytest.raises(stop_at_commit(report_path)):
        run_pipeline()
    loaded_paths = Store(spark, target_path).paths("order_lines")
    assert not Store(spark, report_path).tables
    assert run_pipeline() == EXPECTED_MARGINS
    published_files = list_files_recursively(report_path)
    assert run_pipeline() == EXPECTED_MARGINS
    assert (
        Store(spark, target_path).paths("order_lines"),
        list_files_recursively(report_path),
    ) == (loaded_paths, published_files)

    # Cancelling the Promo order with an upsert into the loaded tables makes the report stale.
    cancelled_order = make_payload("sales_orders", order_id="8", status="cancelled")
    feed = {"incoming_rows": [record(1, "sales_orders", cancelled_order)]}
    upsert_orders(spark, write_extracts(tmp_path / "feed", feed), target_path)
    assert run_pipeline() == "Home,-13.95,-138.81; Tech,331.25,40.83"
