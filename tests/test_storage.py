"""Test staging and table storage, including batch replays and write failures."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from starmart.schemas import LONG
from starmart.session import run_concurrently
from starmart.storage.batches import BatchTable, HistoryTable, KeyedTable
from starmart.storage.scratch import (
    drop_staged_table,
    releasing_staged_tables,
    get_shared_folder,
    stage,
)
from tests.shops import format_rows
from tests.support import rows


def collect_tables(tables) -> dict[str, list[str]]:
    return {name: format_rows(df) for name, df in tables.items()}


def only_new_products(tables):
    empty_tables = {name: df.limit(0) for name, df in tables.items()}
    return empty_tables | {
        "dim_products": tables["dim_products"].replace({"p1": "p8", "p2": "p9"})
    }


def test_staging_uses_shared_folder_and_requires_checkpoint_dir_on_cluster(spark):
    assert all(
        get_shared_folder(spark) in path
        for path in stage(spark.range(3), "x").inputFiles()
    )
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_only_staged_tables_can_be_released(spark):
    def first_file_exists(paths: list[str]) -> bool:
        return Path(paths[0].removeprefix("file://")).exists()

    retained_df = stage(spark.range(3), "x")
    with releasing_staged_tables():
        (temp_files,) = run_concurrently(
            spark, lambda: stage(retained_df, "y").inputFiles()
        )
        assert first_file_exists(temp_files)
    assert not first_file_exists(temp_files) and first_file_exists(
        retained_df.inputFiles()
    )
    with pytest.raises(KeyError):
        drop_staged_table(spark.read.parquet(*retained_df.inputFiles()))


def test_history_is_compacted_and_replays_are_idempotent(spark, tmp_path):
    history = HistoryTable(
        spark, str(tmp_path), {"id": LONG, "day": LONG}, "day", fan_in=2
    )
    for batch in 0, 1, 1, 2, 3, 3, 4:
        history.append(
            spark.range(batch, batch + 1).selectExpr("id", "id % 2 AS day"), batch
        )
    for batch in 0, 3, 5:
        assert rows(history.before(batch)) == [(n, n % 2) for n in range(batch)]
    scanned_dirs = {
        "/".join(Path(path).parts[-5:-3]) for path in history.before(5).inputFiles()
    }
    assert scanned_dirs == {"level_2/batch_no=0", "level_0/batch_no=4"}


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), {"id": LONG})
    with pytest.raises((Py4JJavaError, PySparkException)):
        table.append(
            spark.range(8).selectExpr("if(id = 7, raise_error('lost'), id) AS id"), 1
        )
    table.append(spark.range(50), 2)
    next(tmp_path.glob("batch_no=2/*/_SUCCESS")).unlink()
    assert rows(table.read()) == []

    for batch, row_count in (1, 2), (1, 9), (2, 1):
        table.append(spark.range(row_count), batch)
    assert rows(table.read_batches()) == [(0, 1), (0, 2), (1, 1)]


def test_upserts_are_idempotent_across_replays_and_compaction(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), {"id": LONG, "value": LONG}, ["id"], compact_after=3
    )
    for batch in 0, 1, 2, 2, 3, 0:
        table.upsert(
            spark.range(batch, batch + 2).selectExpr("id", f"{batch}L AS value"), batch
        )
    assert rows(table.read()) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)]
    scanned_dirs = {
        "/".join(Path(path).parts[-4:-2]) for path in table.read().inputFiles()
    }
    assert scanned_dirs == {"snapshots/batch_no=2", "changes/batch_no=3"}
