"""Tests for Parquet extracts, JDBC sources, the table store and the shared directory."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.made_up import make_payload, record, make_rows, make_small_dataset
from tests.support import (
    format_rows,
    create_df,
    sort_rows,
    collect_tuples,
    write_extracts,
)
from tillbook.analytics.questions import run_sql
from tillbook.model import INVENTORY, PRODUCTS
from tillbook.plans.upkeep import compact_store
from tillbook.quality.profile import profile_extract
from tillbook.session import create_child_session
from tillbook.sources import jdbc
from tillbook.sources.extracts import SchemaMismatch, read_table
from tillbook.sources.store import Store
from tillbook.workspace import new_folder, shared_folder


@pytest.mark.parametrize(
    ("column", "spoil"),
    [
        ("restocked_on", lambda table: table.drop_columns("restocked_on")),
        ("min_stock", lambda table: table.drop_columns("min_stock").slice(0, 0)),
        (
            "on_hand",
            lambda table: table.set_column(2, "on_hand", table[2].cast(pa.string())),
        ),
        (
            "store_id",
            lambda table: table.set_column(1, "store_id", table[1].cast(pa.int32())),
        ),
    ],
)
def test_schema_mismatch_in_one_file_reports_table_and_column(
    spark, tmp_path, column, spoil
):
    source = write_extracts(
        tmp_path / "a b", {"inventory": make_small_dataset()["inventory"]}, files=3
    )
    part_file = Path(source, "inventory.parquet", "part-001.parquet")
    pq.write_table(spoil(pq.read_table(part_file)), part_file)
    with pytest.raises(SchemaMismatch, match=f"inventory.{column} is"):
        profile_extract(spark, source, INVENTORY)


def test_all_null_column_is_not_treated_as_missing(spark, tmp_path):
    rows = make_rows(
        "inventory", "product_id restocked_on", (1, None), (2, "2025-01-01")
    )
    source = write_extracts(tmp_path, {"inventory": rows}, files=2)
    profile_df = profile_extract(spark, source, INVENTORY).filter("null_count > 0")
    assert format_rows(profile_df) == "inventory,restocked_on,5,2,1,None"


def test_partitioned_jdbc_extract_preserves_schema_and_rows(spark, tmp_path):
    rows = make_rows(
        "products",
        "product_id name unit_cost",
        (-5, None, None),
        (1, "", "-0.01"),
        (2, " padded\n", "99999999.99"),
        (2**40, "\U0001f6d2" * 40_000, "1.10"),
    )
    products_df = read_table(
        spark, write_extracts(tmp_path, {"products": rows}), PRODUCTS
    )
    # Derby runs in memory inside the Spark JVM and uppercases unquoted identifiers.
    url = "jdbc:derby:memory:extract_test;create=true"
    products_df.toDF(*map(str.upper, products_df.columns)).write.jdbc(url, "products")
    assert jdbc.read_jdbc(spark, {"url": url}, PRODUCTS, 5).rdd.getNumPartitions() == 5
    jdbc_session = create_child_session(spark, {f"{jdbc.SETTINGS_PREFIX}url": url})
    extracted_df = jdbc.extract_table(jdbc_session, table="products", partitions=3)
    assert extracted_df.schema == PRODUCTS.schema
    assert sort_rows(collect_tuples(extracted_df)) == sort_rows(
        collect_tuples(products_df)
    )


def test_jdbc_extract_requires_connection_url(spark):
    with pytest.raises(ValueError, match="spark.tillbook.jdbc.url"):
        jdbc.extract_table(spark)


def test_failed_transaction_leaves_store_unchanged(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.change(step=1) as txn:
        txn.replace("numbers", spark.range(3))
    with pytest.raises(ZeroDivisionError), store.change(step=2) as txn:
        txn.replace("numbers", spark.range(5))
        raise ZeroDivisionError
    reopened_store = Store(spark, str(tmp_path))
    assert (reopened_store.read("numbers").count(), reopened_store.notes) == (
        3,
        {"step": 1},
    )
    assert spark.read.parquet(*reopened_store.superseded()).count() == 5


def test_commit_from_stale_writer_is_rejected(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    stale_writer = Store(spark, str(tmp_path))
    with first_writer.change(writer="first"):
        pass
    with pytest.raises(FileExistsError), stale_writer.change(writer="second"):
        pass
    assert Store(spark, str(tmp_path)).notes == {"writer": "first"}


def test_replace_keys_rewrites_only_files_with_matching_keys(spark, tmp_path):
    store = Store(spark, str(tmp_path / "tables" / "a b"))
    with store.change() as txn:
        txn.replace(
            "notes", spark.range(8, numPartitions=4).selectExpr("id", "'old' AS note")
        )
    before_df = store.read("notes")
    with store.change() as txn:
        updates_df = create_df(spark, "id long, note string", [(0, "new"), (9, "new")])
        txn.replace_keys(
            "notes", create_df(spark, "id long", [(0,), (7,), (9,)]), updates_df
        )
    after_df = store.read("notes")
    assert dict(collect_tuples(after_df)) == dict.fromkeys(range(1, 7), "old") | {
        0: "new",
        9: "new",
    }
    assert len(set(before_df.inputFiles()) & set(after_df.inputFiles())) == 2
    assert before_df.count() == 8
    assert store.superseded() == []


def test_compaction_rewrites_only_fragmented_tables(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.change() as txn:
        txn.replace("tidy", spark.range(4, numPartitions=4))
        for start_id in (6, 0, 3):
            txn.append("scattered", spark.range(start_id, start_id + 3))
    superseded_df = compact_store(spark, store.path, max_folders=2)
    assert sorted(row.folder for row in superseded_df.collect()) == sorted(
        store.paths("scattered")
    )
    compacted_store = Store(spark, store.path)
    assert format_rows(compacted_store.read("scattered")) == "0; 1; 2; 3; 4; 5; 6; 7; 8"
    assert compacted_store.paths("tidy") == store.paths("tidy")


def test_small_folder_compaction_skips_large_folders(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.change() as txn:
        large_files = set(txn.append("seen", spark.range(50_000)).inputFiles())
    for batch in range(1, 8):
        with store.change() as txn:
            txn.append("seen", spark.range(-batch, 1 - batch, numPartitions=1))
            txn.gather_small(max_folders=2, small_bytes=50_000)
        assert len(store.paths("seen")) <= 3
    assert large_files <= set(store.read("seen").inputFiles())
    assert sorted(collect_tuples(store.read("seen"))) == list(zip(range(-7, 50_000)))


def test_scratch_folders_use_configured_checkpoint_dir(spark):
    assert new_folder(spark, "scratch").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_run_sql_reads_feed_only_tables_and_leaves_no_temp_views(spark, tmp_path):
    records = [
        record(1, "suppliers", make_payload("suppliers", name="newer"), minute=9),
        record(2, "suppliers", make_payload("suppliers", name="older"), minute=1),
    ]
    source = write_extracts(tmp_path, make_small_dataset() | {"incoming_rows": records})
    query = """SELECT suppliers.name, count(*)
                  FROM PRODUCTS JOIN suppliers USING (supplier_id) GROUP BY 1"""
    assert format_rows(run_sql(spark, source, query)) == "newer,5"
    assert not spark.catalog.tableExists("products")
