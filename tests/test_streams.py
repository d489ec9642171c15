"""Streaming results must match batch results regardless of arrival order, batching and restarts."""

import json
import shutil
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.made_up import (
    make_dirty_dataset,
    make_payload,
    record,
    make_rows,
    make_small_dataset,
    make_valid_row,
)
from tests.support import (
    append_parquet_file,
    format_rows,
    assert_matches_sql,
    collect_tuples,
    write_extracts,
)
from tillbook.plans.upkeep import compact_store
from tillbook.sources.store import Store
from tillbook.streaming import changes, orders, revenue, validation
from tillbook.streaming import duckdb_sql as sql
from tillbook.streaming.runner import Pace

# Maps each job to its streaming input tables and the reference SQL for its expected result.
STREAMS = {
    revenue.stream_monthly_revenue: (
        "sales_orders order_lines",
        sql.MONTHLY_REVENUE_BY_CHANNEL,
    ),
    revenue.stream_top_products: ("order_lines", sql.TOP_PRODUCTS_BY_MONTH),
    revenue.stream_refund_rate: ("refunds", sql.REFUND_RATE_BY_REASON),
    orders.stream_order_arrivals: ("sales_orders", sql.ORDER_ARRIVALS),
    orders.stream_unpaid_orders: ("sales_orders payments", sql.UNPAID_ORDERS),
    validation.stream_validate_lines: ("order_lines", sql.LINE_VERDICTS),
    changes.stream_customer_upsert: ("incoming_rows", sql.MERGED_CUSTOMERS),
    changes.stream_low_stock_alerts: ("incoming_rows", sql.STOCK_ALERTS),
}


@pytest.mark.parametrize("job", STREAMS)
def test_stream_matches_batch_with_out_of_order_data_and_restarts(
    spark, tmp_path, stop_at_commit, job
):
    table_names, expected_sql = STREAMS[job]
    tables = make_dirty_dataset(seed=2)
    streaming_tables = {name: tables.pop(name) for name in table_names.split()}
    source = tmp_path / "source"
    target = tmp_path / "target"
    write_extracts(source, tables)

    def write_batch(index):
        write_extracts(
            source, {name: rows[index::3] for name, rows in streaming_tables.items()}
        )

    def run_job():
        return job(spark, str(source), str(target), Pace(files_per_batch=1))

    write_batch(0)
    run_job()
    # Simulate a crash after the store commits the first batch but before the checkpoint records it.
    for commit_file in (target / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    write_batch(1)
    write_batch(2)
    stop_at_commit(target, skipping=1)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        run_job()
    for (folder,) in compact_store(spark, str(target), max_folders=1).collect():
        shutil.rmtree(folder)
    assert assert_matches_sql(run_job(), str(source), expected_sql) > 0


def test_single_file_source_is_processed_exactly_once(spark, tmp_path):
    write_extracts(
        tmp_path / "parts", {"sales_orders": make_small_dataset()["sales_orders"]}
    )
    (part_file,) = (tmp_path / "parts" / "sales_orders.parquet").iterdir()
    (tmp_path / "sales_orders.parquet").write_bytes(part_file.read_bytes())
    for _ in range(2):
        arrivals_df = orders.stream_order_arrivals(
            spark, str(tmp_path), str(tmp_path / "target")
        )
        assert sum(row.order_count for row in arrivals_df.collect()) == 8
    shutil.rmtree(tmp_path / "target" / "checkpoint")
    with pytest.raises(FileNotFoundError, match="needs a new target"):
        orders.stream_order_arrivals(spark, str(tmp_path), str(tmp_path / "target"))


def test_stream_without_input_files_returns_empty_result(spark, tmp_path):
    (tmp_path / "sales_orders.parquet").mkdir()
    assert orders.stream_order_arrivals(spark, str(tmp_path)).isEmpty()


def test_unpaid_order_is_flagged_after_timeout_and_cleared_by_late_payment(
    spark, tmp_path
):
    start = datetime(2025, 3, 1)

    def ingest_and_get_unpaid_ids(table, **values):
        append_parquet_file(
            tmp_path, table, [make_valid_row(table, status="completed", **values)]
        )
        unpaid_df = orders.stream_unpaid_orders(
            spark, str(tmp_path), str(tmp_path / "target"), streams_end=False
        )
        return [row.order_id for row in unpaid_df.collect()]

    append_parquet_file(tmp_path, "payments", [])
    assert (
        ingest_and_get_unpaid_ids("sales_orders", order_id=1, received_at=start) == []
    )
    assert (
        ingest_and_get_unpaid_ids(
            "sales_orders", order_id=2, received_at=start + timedelta(8)
        )
        == []
    )
    # A lagging payment stream must not flag orders, and an outlier timestamp on one stream
    # must not time out later orders.
    assert (
        ingest_and_get_unpaid_ids(
            "payments", order_id=9, received_at=start + timedelta(1)
        )
        == []
    )
    assert ingest_and_get_unpaid_ids(
        "payments", order_id=9, received_at=start + timedelta(9999)
    ) == [1]
    assert (
        ingest_and_get_unpaid_ids(
            "payments", order_id=1, received_at=start + timedelta(7)
        )
        == []
    )


def test_late_inventory_update_revises_alerts(spark, tmp_path):
    def ingest_and_get_alerts(*stock_counts):
        records = [
            record(
                minute, "inventory", make_payload("inventory", on_hand=units), minute
            )
            for minute, units in stock_counts
        ]
        append_parquet_file(tmp_path, "incoming_rows", records)
        alerts_df = changes.stream_low_stock_alerts(
            spark, str(tmp_path), str(tmp_path / "target")
        )
        return format_rows(alerts_df.select("record_id", "alert").orderBy("record_id"))

    assert (
        ingest_and_get_alerts((1, "0"), (2, "5"), (5, "0"))
        == "1,low; 2,recovered; 5,low"
    )
    assert ingest_and_get_alerts((3, "9"), (4, "0")) == "1,low; 2,recovered; 4,low"
    assert (
        ingest_and_get_alerts((6, "0"), (7, "1"))
        == "1,low; 2,recovered; 4,low; 7,recovered"
    )


def test_invalid_customer_record_is_quarantined_once(spark, tmp_path):
    append_parquet_file(
        tmp_path, "customers", make_rows("customers", "customer_id", (1,))
    )
    for _ in range(2):
        invalid_record = record(
            1, "customers", make_payload("customers", segment="vip")
        )
        append_parquet_file(tmp_path, "incoming_rows", [invalid_record])
    target = str(tmp_path / "target")
    customers_df = changes.stream_customer_upsert(
        spark, str(tmp_path), target, Pace(files_per_batch=1)
    )
    assert collect_tuples(customers_df.select("segment", "updated_at")) == [
        ("VIP", None)
    ]
    quarantined_df = Store(spark, target).read("quarantine/customers_changes")
    assert collect_tuples(quarantined_df.select("payload", "verdict")) == [
        (invalid_record["payload"], "bad_value")
    ]


def test_customer_changes_are_merged_while_stream_runs(spark, tmp_path, stop_at_commit):
    append_parquet_file(
        tmp_path, "customers", make_rows("customers", "customer_id", *zip(range(1, 21)))
    )
    for start_id in range(1, 13, 3):
        records = [
            record(
                n,
                "customers",
                make_payload("customers", customer_id=str(n), segment="new"),
            )
            for n in range(start_id, start_id + 3)
        ]
        append_parquet_file(tmp_path, "incoming_rows", records)
    target = tmp_path / "target"
    # Commit the initial snapshot and all four batches, then fail the job before it completes.
    with pytest.raises(stop_at_commit(target, skipping=5)):
        changes.stream_customer_upsert(
            spark, str(tmp_path), str(target), Pace(files_per_batch=1)
        )
    versions = [
        json.loads(file.read_text()) for file in sorted(target.glob("versions/*.json"))
    ]
    has_pending_changes = [
        changes.CUSTOMER_CHANGES in version["tables"] for version in versions
    ]
    assert has_pending_changes == [False, False, True, False, True]
    store = Store(spark, str(target))
    assert store.read("customers").filter("segment = 'new'").count() == 9
    segment_counts_df = changes.read_current_customers(store).groupBy("segment").count()
    assert dict(collect_tuples(segment_counts_df)) == {"new": 12, "VIP": 8}
