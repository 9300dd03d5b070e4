"""Tests for scanning folders of CSV files and inferring their schemas."""

import gzip
import re
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from starmart.schemas import EXPORT_COLUMNS, MONEY, TEXT
from starmart.sources.csv_scan import scan_csv, infer_types
from tests.support import rows

HEADER = ",".join(EXPORT_COLUMNS["payments"])
FRAGMENTS = [*'"",,\n\n a\r', '""', ',"', '"\n']


def write(folder: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(exist_ok=True)
        is_gzip = name.lower().endswith(".gz")
        (folder / name).write_bytes(
            gzip.compress(text.encode()) if is_gzip else text.encode()
        )
    return str(folder)


def test_infers_column_type_from_all_values(spark, tmp_path):
    columns = {
        "long": (
            ["01046", "+3000000000", str(-(2**63))],
            ("bigint", 0, -(2**63), 3 * 10**9),
        ),
        "too long": (["1", str(2**63), "NA"], ("string", 1)),
        "fraction": (["-23.5456", str(2**63), "1e3"], ("double", 0, -23.5456, 2.0**63)),
        "truth": (["TRUE", "false", ""], ("boolean", 1)),
        "mixed": (["true", "1", "2"], ("string", 0)),
        "time": (["2024-01-02 03:04:05"] * 3, ("string", 0)),
        "nothing": (["", "null", '""'], (3,)),
    }
    records = [
        columns,
        *zip(*(values for values, _ in columns.values())),
        ["too many"] * 8,
    ]
    files = {"a/any.csv.gz": "\n".join(map(",".join, records))}
    files |= {"b.csv": '"only, header"', "c.csv": ""}
    *inferred, header_only = sorted(
        infer_types(spark, write(tmp_path, files), 16).collect()
    )
    assert header_only == (
        "b.csv",
        1,
        "only, header",
        None,
        0,
        0,
        None,
        None,
        None,
        None,
    )
    assert [(row.path, row.column_name, row.row_count) for row in inferred] == [
        ("a/any.csv.gz", name, 3) for name in columns
    ]
    column_stats = [
        tuple(v for v in (row[3], *row[5:]) if v is not None) for row in inferred
    ]
    assert column_stats == [expected for _, expected in columns.values()]


def test_scans_csv_with_inferred_or_explicit_schema(spark, tmp_path):
    files = {
        "a.csv": 'zip,geo.lat,note\n01046,-23.5456,"a\n""b"""\n',
        "b.csv": "note,zip\n12x,3000000000",
    }
    folder = write(tmp_path, files)
    df = scan_csv(spark, folder).select("row_pos", "zip", "`geo.lat`", "note")
    assert [dtype for _, dtype in df.dtypes] == ["bigint", "bigint", "double", "string"]
    assert sorted(df.collect()) == [
        (1, 1046, -23.5456, 'a\n"b"'),
        (2, 3 * 10**9, None, "12x"),
    ]
    assert rows(scan_csv(spark, f"{folder}/a.csv", {"zip": TEXT})) == [(1, "01046")]
    with pytest.raises(PySparkException, match="malformed geo.lat: -23.5456"):
        scan_csv(spark, folder, {"geo.lat": MONEY}).collect()
