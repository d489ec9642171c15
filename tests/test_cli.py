"""Tests for the command-line interface."""

from datetime import date
from pathlib import Path

from tests.support import collect_tuples
from tillbook.cli import build_parser, discover_jobs, main


def test_prints_result_to_stdout(spark, shop, capsys):
    main(["total_net_revenue", shop])
    assert "821.30" in capsys.readouterr().out


def test_writes_result_with_given_options(spark, shop, tmp_path):
    output_path = str(tmp_path / "top")
    main(["top_products", shop, "--size", "1", "--output", output_path])
    assert collect_tuples(spark.read.parquet(output_path)) == [("Phone", 1, 500)]


def test_streaming_job_accepts_files_per_batch_option(spark, shop, tmp_path):
    main(
        [
            "stream_order_arrivals",
            shop,
            "--target",
            str(tmp_path),
            "--files-per-batch",
            "1",
        ]
    )
    assert (tmp_path / "tables" / "order_arrivals").is_dir()


def test_options_are_parsed_as_job_parameter_types():
    args = build_parser().parse_args(
        ["idle_stock_value", "extracts", "--today", "2026-03-01"]
    )
    assert (args.today, args.idle_days) == (date(2026, 3, 1), 180)


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []
