"""End-to-end CLI tests, from CSV ingestion to reporting."""

import pytest

from starmart.cli import main
from tests.shops import TINY_WAREHOUSE, format_rows, tiny_shop, write_csv_folder
from tests.support import write_shop


@pytest.fixture
def csv_folder(tmp_path):
    return write_csv_folder(tmp_path / "delivery", tiny_shop())


def test_load_rerun_and_report(spark, csv_folder, tmp_path, capsys):
    target_args = [str(tmp_path / "warehouse"), "--database", "from_csv"]
    assert main(["etl", csv_folder, *target_args]) == 0
    tables = {
        name: spark.table(f"from_csv.{name}").drop("batch_no")
        for name in TINY_WAREHOUSE
    }
    assert {name: format_rows(df) for name, df in tables.items()} == TINY_WAREHOUSE

    assert main(["etl", csv_folder, *target_args]) == 1
    assert "already stored" in capsys.readouterr().err

    report_path = str(tmp_path / "report")
    assert (
        main(["report", *target_args, "--by", "payment_type", "--output", report_path])
        == 0
    )
    assert format_rows(
        spark.read.parquet(report_path).select("payment_type", "orders", "paid_value")
    ) == [
        "boleto,1,11.50",
        "credit_card,2,57.00",
        "voucher,1,15.00",
    ]


def test_etl_rejects_empty_or_missing_input_folder(spark, tmp_path, capsys):
    assert (
        main(["etl", str(tmp_path), str(tmp_path / "warehouse"), "--mode", "overwrite"])
        == 1
    )
    assert "no file was accepted for customers, orders" in capsys.readouterr().err
    with pytest.raises(FileNotFoundError):
        main(["etl", str(tmp_path / "misspelt"), str(tmp_path / "warehouse")])


def test_append_period_is_idempotent_and_matches_full_rebuild(
    spark, tiny_dir, tmp_path, capsys
):
    target = str(tmp_path / "warehouse")
    database_args = ["--database", "by_period"]
    for _ in range(2):
        assert main(["append-period", tiny_dir, target, "2018-Q1", *database_args]) == 0
    assert capsys.readouterr().out.count("nothing to do") == 1
    assert (
        main(
            [
                "diff",
                tiny_dir,
                target,
                *database_args,
                "--output",
                str(tmp_path / "diff"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "diff")).isEmpty()


def test_split_queries_write_all_output_tables_including_empty_ones(spark, tmp_path):
    data_dir = write_shop(tmp_path, tiny_shop())
    target = tmp_path / "outputs"
    for name in "split_orders_by_status", "split_items_on_category":
        assert main(["query", name, data_dir, "--target", str(target)]) == 0
    row_counts = {
        path.name: spark.read.parquet(str(path)).count() for path in target.iterdir()
    }
    assert row_counts == dict(
        canceled=1, shipped=1, unavailable=1, invoiced=0, clean=6, rejected=1
    )
