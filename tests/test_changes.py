"""Tests for change feed ingestion, upserts, incremental revenue refresh and table layout."""

from datetime import date, datetime

import pytest

from tests.made_up import make_payload, record, make_small_dataset, make_valid_row
from tests.support import (
    append_parquet_file,
    format_rows,
    get_executed_plan,
    sort_rows,
    collect_tuples,
    write_extracts,
)
from tillbook.plans import layout
from tillbook.plans.merge import (
    order_status_history,
    upsert_inventory,
    upsert_orders,
    upsert_table,
)
from tillbook.plans.refresh import advance_monthly_revenue
from tillbook.sources.store import Store


def make_order_change(record_id, order_id, status, minute):
    payload = make_payload("sales_orders", order_id=str(order_id), status=status)
    return record(record_id, "sales_orders", payload, minute)


ORDER_CHANGES = [
    make_order_change(1, 5, "returned", minute=9),
    make_order_change(2, 5, "completed", minute=3),
    make_order_change(3, 5, "completed", minute=4),
    make_order_change(4, 5, "cancelled", minute=9),
    make_order_change(5, 20, "pending", minute=1),
    make_order_change(6, 1, "Completed", minute=1),
]


def test_order_upsert_is_idempotent_and_atomic(spark, tmp_path, stop_at_commit):
    source = write_extracts(
        tmp_path / "source", make_small_dataset() | {"incoming_rows": ORDER_CHANGES}
    )
    target = str(tmp_path / "target")

    def run_upsert():
        merged_df = upsert_orders(spark, source, target).filter("action != 'kept'")
        return format_rows(
            merged_df.select("order_id", "status", "action").orderBy("order_id")
        )

    def read_stored_orders():
        return sort_rows(collect_tuples(Store(spark, target).read("sales_orders")))

    assert run_upsert() == "5,cancelled,updated; 20,pending,inserted"
    first_run_rows = read_stored_orders()
    with pytest.raises(stop_at_commit(target)):
        run_upsert()
    assert read_stored_orders() == first_run_rows
    assert run_upsert() == "5,cancelled,updated; 20,pending,updated"
    assert read_stored_orders() == first_run_rows and len(first_run_rows) == 9
    quarantined_df = Store(spark, target).read("quarantine/sales_orders_changes")
    assert format_rows(quarantined_df.select("record_id", "verdict")) == "6,bad_value"


def test_upsert_treats_missing_orders_table_as_empty(spark, tmp_path):
    merged_df = upsert_orders(
        spark, write_extracts(tmp_path, {"incoming_rows": ORDER_CHANGES})
    )
    assert dict(collect_tuples(merged_df.select("order_id", "action"))) == {
        5: "inserted",
        20: "inserted",
    }


def test_inventory_upsert_applies_latest_valid_count_per_product_and_store(
    spark, tmp_path
):
    stock_counts = [
        ("1", "1", "7", 5),
        ("1", "1", "8", 2),
        ("1", "2", "3", 1),
        ("2", "1", "-1", 9),
    ]
    records = [
        record(
            n,
            "inventory",
            make_payload("inventory", product_id=p, store_id=s, on_hand=units),
            minute,
        )
        for n, (p, s, units, minute) in enumerate(stock_counts)
    ]
    source = write_extracts(tmp_path, make_small_dataset() | {"incoming_rows": records})
    merged_df = upsert_inventory(spark, source).select(
        "product_id", "store_id", "on_hand", "action"
    )
    assert format_rows(merged_df.orderBy("product_id", "store_id")) == (
        "1,1,7,updated; 1,2,3,inserted; 1,3,0,kept; 2,1,5,kept; 3,2,1,kept; 3,4,9,kept"
    )


def test_product_upsert_breaks_timestamp_ties_by_highest_record_id(spark, tmp_path):
    records = [
        record(
            n,
            "products",
            make_payload("products", product_id=product_id, unit_cost=cost),
        )
        for n, (product_id, cost) in enumerate(
            [("5", "2.00"), ("5", "3.005"), ("6", "4.00")]
        )
    ]
    source = write_extracts(tmp_path, make_small_dataset() | {"incoming_rows": records})
    merged_df = (
        upsert_table(spark, source).filter("product_id > 3").orderBy("product_id")
    )
    assert format_rows(merged_df.select("product_id", "unit_cost", "action")) == (
        "4,20.00,kept; 5,3.01,updated; 6,4.00,inserted"
    )


def test_history_drops_unchanged_statuses_and_keeps_zero_duration_versions(
    spark, tmp_path
):
    source = write_extracts(
        tmp_path, make_small_dataset() | {"incoming_rows": ORDER_CHANGES}
    )
    history_df = (
        order_status_history(spark, source).filter("order_id = 5").orderBy("version")
    )
    versions_df = history_df.selectExpr(
        "status", "minute(valid_from)", "minute(valid_to)"
    )
    assert (
        format_rows(versions_df)
        == "pending,None,3; completed,3,9; returned,9,9; cancelled,9,None"
    )


def test_refresh_restates_only_months_with_new_sales(spark, tmp_path, stop_at_commit):
    source = tmp_path / "source"
    target = str(tmp_path / "target")
    late_arrival = datetime(2025, 7, 1)

    def refresh(until=None):
        monthly_df = advance_monthly_revenue(spark, str(source), target, until).orderBy(
            "month"
        )
        return format_rows(monthly_df.drop("month"))

    write_extracts(source, make_small_dataset())
    early_line = make_valid_row("order_lines", line_id=10, order_id=9, discount_pct="0")
    append_parquet_file(source, "order_lines", [early_line])
    assert refresh() == "None,685.03,True; None,136.28,True; None,0.00,True"

    # January's total ends in half a cent; adding another verifies that stored sums are unrounded.
    half_cent_line = {
        "line_id": 11,
        "unit_price": "0.01",
        "discount_pct": "50",
        "received_at": late_arrival,
    }
    append_parquet_file(
        source, "order_lines", [make_valid_row("order_lines", **half_cent_line)] * 2
    )
    order = {
        "order_id": 9,
        "status": "completed",
        "order_date": "2025-04-09",
        "received_at": late_arrival,
    }
    append_parquet_file(
        source, "sales_orders", [make_valid_row("sales_orders", **order)]
    )
    with pytest.raises(stop_at_commit(target)):
        refresh()
    assert refresh() == "685.03,685.03,True; 136.28,136.28,False; 0.00,1.00,True"
    unchanged = "685.03,685.03,False; 136.28,136.28,False; 1.00,1.00,False"
    assert refresh(until="2025-01-01") == unchanged
    assert refresh() == unchanged

    # Add a late-arriving file whose rows predate the last refresh: one new line, plus duplicates.
    late_line = make_valid_row(
        "order_lines", line_id=12, unit_price="100", discount_pct="0"
    )
    append_parquet_file(
        source,
        "order_lines",
        [late_line, late_line, make_small_dataset()["order_lines"][0]],
    )
    assert refresh() == "685.03,785.03,True; 136.28,136.28,False; 1.00,1.00,False"


@pytest.fixture(scope="module")
def clustered(cluster_like, shop, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("clustered"))
    for _ in range(2):
        layout.write_clustered(cluster_like, shop, target, buckets=3)
    return Store(cluster_like, target)


def test_bucketed_orders_and_lines_join_without_shuffle(clustered):
    # Simulate a new application whose catalog does not have the tables registered.
    for table in clustered.spark.catalog.listTables():
        clustered.spark.sql(f"DROP TABLE {table.name}")
    orders_df, lines_df = (
        layout.read_bucketed(clustered, name)
        for name in ("sales_orders", "order_lines")
    )
    line_counts_df = orders_df.join(lines_df, "order_id").groupBy("order_id").count()
    assert "Exchange" not in get_executed_plan(line_counts_df)
    assert dict(collect_tuples(line_counts_df)) == {
        1: 2,
        2: 1,
        3: 2,
        4: 1,
        5: 1,
        6: 1,
        8: 1,
    }


def test_status_and_date_range_filters_prune_partitions(clustered):
    date_range = date(2025, 2, 2), date(2025, 2, 28)
    completed_df = layout.filter_by_status(clustered.read("sales_orders"), "completed")
    orders_df = layout.filter_by_date_range(
        completed_df, "order_date", *date_range
    ).select("order_id")
    refunds_df = layout.filter_by_date_range(
        clustered.read("refunds"), "refund_date", *date_range
    )
    assert (format_rows(orders_df), format_rows(refunds_df.select("refund_id"))) == (
        "7",
        "1",
    )
    for df, partition_columns in [
        (orders_df, ["status_group", "month"]),
        (refunds_df, ["month"]),
    ]:
        partition_filters = (
            get_executed_plan(df).split("PartitionFilters: ")[1].split("]")[0]
        )
        assert all(column in partition_filters for column in partition_columns)


def test_fact_table_is_partitioned_by_month_and_overwritten_on_rerun(
    spark, shop, tmp_path
):
    for _ in range(2):
        fact_df = layout.sales_fact_table(spark, shop, str(tmp_path))
    assert fact_df.count() == 7
    partitions = {file.split("/")[-2] for file in fact_df.inputFiles()}
    assert partitions == {"month=2025-01-01", "month=2025-02-01", "month=2025-04-01"}
